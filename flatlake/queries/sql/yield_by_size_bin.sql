SELECT area, size_bin, count(*) FILTER (listing_type = 'sale') AS listing_count,
       avg(price_numeric) FILTER (listing_type = 'sale') AS avg_price,
       count(*) FILTER (listing_type = 'rent') AS rent_listing_count,
       avg(price_numeric) FILTER (listing_type = 'rent') AS avg_monthly_rent,
       avg_monthly_rent * 12 / avg_price * 100 AS rental_yield_percent
FROM silver_rows WHERE price_numeric > 0 AND size_numeric > 0 AND named_area <> 'unknown'
GROUP BY area, size_bin
HAVING listing_count >= 5 AND rent_listing_count > 0
