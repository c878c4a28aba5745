WITH gaps AS (
    SELECT *, scrape_date - lag(scrape_date) OVER (PARTITION BY listing_type, listing_id ORDER BY scrape_date) AS gap
    FROM (SELECT DISTINCT listing_type, listing_id, scrape_date FROM parsed_cards WHERE listing_id <> '')
), numbered AS (
    SELECT *, count(*) FILTER (gap > 7) OVER (PARTITION BY listing_type, listing_id ORDER BY scrape_date) AS spell
    FROM gaps
)
SELECT listing_type, listing_id, min(scrape_date) AS first_seen, max(scrape_date) AS last_seen, count(*) AS days_seen,
       max(scrape_date) < (SELECT max(scrape_date) - 7 FROM bronze_listings) AS is_delisted
FROM numbered
GROUP BY listing_type, listing_id, spell
