SELECT coalesce(canonical_area, 'unknown') AS area, count(*) AS listing_count,
       avg(price_numeric) AS avg_price, avg(price_per_m2) AS avg_price_per_m2
FROM silver_rows LEFT JOIN area_spelling_groups spelling ON spelling.area = named_area
WHERE listing_type = 'sale'
GROUP BY 1
