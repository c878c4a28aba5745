WITH inputs AS (
    SELECT scrape_date > (SELECT max(scrape_date) - 14 FROM bronze_listings) AS is_recent,
           unnest(['size_bin', 'bedrooms_numeric', 'bathrooms_numeric', 'area', 'is_compound',
                   'compound_final']) AS input,
           unnest([size_bin, bedrooms_numeric::VARCHAR, bathrooms_numeric::VARCHAR, area,
                   is_compound::VARCHAR, compound_final]) AS label
    FROM model_rows
), labels AS (
    SELECT input, label, count(*) FILTER (NOT is_recent) AS before, count(*) FILTER (is_recent) AS after
    FROM inputs GROUP BY input, label
), counts AS (
    SELECT input, sum(before) AS earlier, sum(after) AS recent, count(*) FILTER (before = 0) AS unseen
    FROM labels GROUP BY input, CASE WHEN before + after >= 20 THEN label END
), shares AS (
    SELECT *, (earlier + 0.5)::DOUBLE / sum(earlier + 0.5) OVER (PARTITION BY input) AS earlier_share,
           (recent + 0.5)::DOUBLE / sum(recent + 0.5) OVER (PARTITION BY input) AS recent_share
    FROM counts
)
SELECT input, sum(earlier)::BIGINT AS earlier_rows, sum(recent)::BIGINT AS recent_rows,
       sum(unseen)::BIGINT AS new_values,
       (count(*) - 1) * (1 / nullif(earlier_rows, 0) + 1 / nullif(recent_rows, 0)) AS chance_index,
       CASE WHEN chance_index IS NOT NULL THEN greatest(
           sum((recent_share - earlier_share) * ln(recent_share / earlier_share)) - chance_index, 0
       ) END AS stability_index
FROM shares
GROUP BY input
