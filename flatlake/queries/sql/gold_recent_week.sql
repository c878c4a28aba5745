SELECT named_area AS area, count(*) AS listing_count, avg(price_numeric) AS avg_price,
       avg(price_per_m2) AS avg_price_per_m2, count(DISTINCT scrape_date) AS days_seen
FROM silver_rows
WHERE listing_type = 'sale' AND scrape_date > (SELECT max(scrape_date) - 7 FROM bronze_listings)
GROUP BY named_area
