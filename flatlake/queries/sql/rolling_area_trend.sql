WITH homes AS (
    SELECT area, scrape_date AS seen, price_per_m2 FROM silver_rows
    WHERE listing_type = 'sale' AND price_numeric > 0 AND size_numeric > 0 AND named_area <> 'unknown'
)
SELECT area, scrape_date, count(*) FILTER (scrape_date - seen < 7) AS row_count_7d,
       avg(price_per_m2) FILTER (scrape_date - seen < 7) AS price_per_m2_7d,
       avg(price_per_m2) FILTER (scrape_date - seen >= 7) AS prior_price_per_m2_7d,
       price_per_m2_7d / prior_price_per_m2_7d AS ratio_to_prior
FROM (SELECT DISTINCT area, seen AS scrape_date FROM homes) JOIN homes USING (area)
WHERE scrape_date - seen BETWEEN 0 AND 13
GROUP BY area, scrape_date
