SELECT area, scrape_date, count(*) FILTER (listing_type = 'sale') AS listing_count,
       avg(price_numeric) FILTER (listing_type = 'sale') AS avg_price,
       count(*) FILTER (listing_type = 'rent') AS rent_listing_count,
       avg(price_numeric) FILTER (listing_type = 'rent') AS avg_monthly_rent,
       avg_monthly_rent * 12 / nullif(avg_price, 0) * 100 AS rental_yield_percent
FROM silver_rows WHERE named_area <> 'unknown'
GROUP BY area, scrape_date
HAVING listing_count > 0 AND rent_listing_count > 0
