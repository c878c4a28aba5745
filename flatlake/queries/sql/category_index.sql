WITH labels AS (
    SELECT 'area' AS feature, area AS label FROM model_rows
    UNION ALL
    SELECT 'compound_final', compound_final FROM model_rows
)
SELECT feature, label, count(*) AS row_count,
       (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, label) - 1)::INTEGER AS label_index
FROM labels
GROUP BY feature, label
