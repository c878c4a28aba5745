WITH titles AS (
    SELECT listing_type, listing_id, regexp_extract_all(lower(title), '\pL+') AS words
    FROM parsed_cards
    QUALIFY row_number() OVER (PARTITION BY listing_type, listing_id ORDER BY scrape_date DESC, row_id DESC) = 1
), homes AS (
    SELECT listing_type, area, words, ln(price_numeric / size_numeric) AS log_price,
           log_price - avg(log_price) OVER (PARTITION BY listing_type, area) AS deviation
    FROM current_listings JOIN titles USING (listing_type, listing_id)
    WHERE price_numeric > 0 AND size_numeric > 0 AND area NOT IN ('', 'unknown')
), terms AS (
    SELECT listing_type, area, deviation,
           unnest(list_distinct(words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))])) AS term
    FROM homes
)
SELECT listing_type, term, count(*) AS listing_count, count(DISTINCT area) AS area_count,
       exp(avg(deviation)) AS price_ratio,
       exp(avg(deviation) - 1.96 * stddev_samp(deviation) / sqrt(count(*))) AS ratio_low,
       exp(avg(deviation) + 1.96 * stddev_samp(deviation) / sqrt(count(*))) AS ratio_high
FROM terms
GROUP BY listing_type, term
HAVING count(*) >= 10
