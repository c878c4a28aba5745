WITH calendar AS (
    SELECT listing_type,
           unnest(generate_series((SELECT min(scrape_date) FROM bronze_listings),
                                  (SELECT max(scrape_date) FROM bronze_listings), INTERVAL 1 DAY))::DATE AS scrape_date
    FROM (SELECT DISTINCT listing_type FROM bronze_listings)
)
SELECT listing_type, scrape_date, count(row_id) AS row_count,
       count(*) FILTER (landed_at::DATE > scrape_date) AS late_rows,
       max(landed_at::DATE - scrape_date)::INTEGER AS max_delay_days,
       CASE WHEN row_count = 0 THEN 'missing' WHEN late_rows = row_count THEN 'late'
            WHEN late_rows > 0 THEN 'partly_late' ELSE 'on_time' END AS status
FROM calendar LEFT JOIN bronze_listings USING (listing_type, scrape_date)
GROUP BY listing_type, scrape_date
