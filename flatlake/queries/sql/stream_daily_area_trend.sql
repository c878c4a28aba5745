WITH accepted AS (
    SELECT * FROM parsed_cards WHERE listing_type = 'sale' AND landed_at::DATE - scrape_date <= 3
    QUALIFY row_id = min(row_id) OVER (PARTITION BY scrape_date, url, price)
)
SELECT area, scrape_date, count(*) AS listing_count, avg(price_numeric) AS avg_price,
       avg(price_per_m2) AS avg_price_per_m2
FROM accepted
GROUP BY area, scrape_date
