WITH homes AS (
    SELECT listing_type, listing_id, area, price_numeric / size_numeric AS price_per_m2,
           median(price_numeric / size_numeric) OVER market AS median_price_per_m2
    FROM current_listings WHERE price_numeric > 0 AND size_numeric > 0 AND area NOT IN ('', 'unknown')
    WINDOW market AS (PARTITION BY listing_type, area)
    QUALIFY count(*) OVER market >= 5
)
SELECT *, CASE WHEN price_per_m2 > median_price_per_m2 THEN 'high' ELSE 'low' END AS side
FROM homes WHERE price_per_m2 > 4 * median_price_per_m2 OR price_per_m2 < median_price_per_m2 / 4
