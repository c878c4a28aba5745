SELECT area, count(*) FILTER (listing_type = 'sale') AS listing_count,
       avg(price_numeric) FILTER (listing_type = 'sale') AS avg_price,
       avg(price_numeric / size_numeric) FILTER (listing_type = 'sale' AND size_numeric > 0) AS avg_price_per_m2,
       count(*) FILTER (listing_type = 'rent') AS rent_listing_count,
       avg(price_numeric) FILTER (listing_type = 'rent') AS avg_monthly_rent,
       avg_monthly_rent * 12 / nullif(avg_price, 0) * 100 AS rental_yield_percent
FROM current_listings WHERE area NOT IN ('', 'unknown')
GROUP BY area
HAVING listing_count > 0
