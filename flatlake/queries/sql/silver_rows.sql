-- The first card of each offer and day: Silver, but for the title's language.
SELECT *, count(*) OVER (PARTITION BY listing_type, scrape_date, url, price) AS copies
FROM parsed_cards
QUALIFY row_id = min(row_id) OVER (PARTITION BY listing_type, scrape_date, url, price)
