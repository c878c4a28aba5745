SELECT area, scrape_date, count(*) AS listing_count, avg(price_numeric) AS avg_price,
       avg(price_per_m2) AS avg_price_per_m2
FROM silver_rows WHERE listing_type = 'sale'
GROUP BY area, scrape_date
