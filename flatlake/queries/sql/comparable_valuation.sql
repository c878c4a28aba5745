WITH homes AS (
    SELECT * FROM current_listings
    WHERE listing_type = 'sale' AND price_numeric > 200000 AND size_numeric > 0 AND area NOT IN ('', 'unknown')
)
SELECT own.listing_id, own.area, own.size_numeric, own.price_numeric, count(other.listing_id) AS comparables,
       CASE WHEN comparables >= 5 THEN own.size_numeric * avg(other.price_numeric / other.size_numeric) END AS estimate,
       own.price_numeric / estimate AS price_ratio
FROM homes own LEFT JOIN homes other
    ON other.area = own.area AND other.listing_id <> own.listing_id
    AND 10 * abs(other.size_numeric::BIGINT - own.size_numeric) <= own.size_numeric
GROUP BY own.listing_id, own.area, own.size_numeric, own.price_numeric
