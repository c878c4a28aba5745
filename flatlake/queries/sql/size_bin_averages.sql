SELECT size_bin, count(*) AS row_count, avg(bedrooms_numeric) AS avg_bedrooms_for_bin,
       avg(bathrooms_numeric) AS avg_bathrooms_for_bin
FROM silver_rows WHERE listing_type = 'sale'
GROUP BY size_bin
