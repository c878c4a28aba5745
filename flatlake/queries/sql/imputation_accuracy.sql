WITH counts AS (
    SELECT size_bin, 'bedrooms' AS room, bedrooms_numeric AS rooms
    FROM silver_rows WHERE listing_type = 'sale'
    UNION ALL
    SELECT size_bin, 'bathrooms', bathrooms_numeric FROM silver_rows WHERE listing_type = 'sale'
), filled AS (
    SELECT *, round(avg(rooms) OVER (PARTITION BY size_bin, room)) AS fill_value FROM counts
)
SELECT size_bin, room, fill_value, count(rooms) AS known_rows, count(*) - count(rooms) AS missing_rows,
       avg((rooms = fill_value)::INTEGER) AS exact_share, avg(abs(rooms - fill_value)) AS mean_error
FROM filled
GROUP BY size_bin, room, fill_value
