WITH spans AS (
    SELECT listing_type, coalesce(nullif(area, ''), 'unknown') AS named_area, last_seen - first_seen + 1 AS days,
           (SELECT max(scrape_date) FROM bronze_listings) - last_seen > 7 AS is_closed
    FROM current_listings
)
SELECT listing_type, named_area AS area, count(*) AS listing_count, count(*) FILTER (is_closed) AS closed_listings,
       avg(days) FILTER (is_closed) AS avg_days_closed,
       median(days::DOUBLE) FILTER (is_closed) AS median_days_closed,
       avg(days) FILTER (NOT is_closed) AS avg_days_open
FROM spans
GROUP BY listing_type, named_area
