-- Every raw card with all that can be read from it.
SELECT *,
       coalesce(nullif(area, ''), 'unknown') AS named_area,
       CASE WHEN size_numeric > 0 THEN price_numeric / size_numeric END AS price_per_m2,
       CASE WHEN size_numeric < 100 THEN 'small'
            WHEN size_numeric < 150 THEN 'medium'
            WHEN size_numeric < 200 THEN 'large'
            WHEN size_numeric < 300 THEN 'xlarge'
            ELSE 'huge' END AS size_bin,
       date_trunc('week', scrape_date)::DATE AS week_start
FROM bronze_listings JOIN listing_numbers USING (row_id) JOIN listing_location USING (row_id)
