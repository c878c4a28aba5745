-- Each listing's price on each day that it had one, beside its previous such day.
WITH prices AS (
    SELECT listing_type, listing_id, scrape_date, arg_max(price_numeric, row_id) AS price
    FROM parsed_cards WHERE listing_id <> '' AND price_numeric > 0
    GROUP BY listing_type, listing_id, scrape_date
)
SELECT *, lag(scrape_date) OVER by_day AS previous_date, lag(price) OVER by_day AS previous_price
FROM prices
WINDOW by_day AS (PARTITION BY listing_type, listing_id ORDER BY scrape_date)
