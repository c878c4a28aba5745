WITH cards AS (
    SELECT *, to_json([title, size, bedrooms, bathrooms])::VARCHAR AS version,
           first_value(version) OVER (PARTITION BY listing_type, scrape_date, url, price ORDER BY row_id) AS kept_version
    FROM bronze_listings
)
SELECT min(row_id) AS kept_row_id, listing_type, scrape_date, url, price, count(*) AS copies,
       count(DISTINCT version) AS versions, count(*) FILTER (version <> kept_version) AS differing_rows
FROM cards
GROUP BY listing_type, scrape_date, url, price
HAVING versions > 1
