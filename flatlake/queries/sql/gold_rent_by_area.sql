SELECT area, count(*) AS rent_listing_count, avg(price_numeric) AS avg_monthly_rent
FROM silver_rows WHERE listing_type = 'rent'
GROUP BY area
