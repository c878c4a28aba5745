SELECT listing_type, listing_id, (row_number() OVER by_day)::INTEGER AS version_no, price, previous_price,
       scrape_date AS valid_from, lead(scrape_date) OVER by_day AS valid_to
FROM daily_price_steps WHERE previous_price IS NULL OR price <> previous_price
WINDOW by_day AS (PARTITION BY listing_type, listing_id ORDER BY scrape_date)
