WITH placed AS (
    SELECT price_numeric, price_per_m2,
           coalesce(nullif(regexp_extract(url, '(cairo|giza|alexandria)-', 1), ''), 'unknown') AS city,
           string_split(regexp_extract(url, '(?s)(?:cairo|giza|alexandria)-(.*)/', 1), '-') AS words,
           coalesce(nullif(array_to_string(words[1:3], '-'), ''), 'unknown') AS city_area
    FROM silver_rows WHERE listing_type = 'sale'
)
SELECT ['area', 'city', NULL, 'all'][grouping(city, city_area) + 1] AS grain, city, city_area AS area,
       count(*) AS listing_count, avg(price_numeric) AS avg_price, avg(price_per_m2) AS avg_price_per_m2
FROM placed
GROUP BY ROLLUP (city, city_area)
HAVING count(*) > 0
