SELECT listing_type, scrape_date, count(*) AS row_count,
       count(*) FILTER (coalesce(area, '') = '') AS missing_area,
       count(*) FILTER (coalesce(listing_id, '') = '') AS missing_id,
       count(*) FILTER (price_numeric IS NULL) AS missing_price,
       count(*) FILTER (size_numeric IS NULL) AS missing_size,
       count(*) FILTER (bedrooms_numeric IS NULL) AS missing_bedrooms,
       count(*) FILTER (bathrooms_numeric IS NULL) AS missing_bathrooms,
       count(*) FILTER (size_numeric = 0) AS zero_size
FROM silver_rows
GROUP BY listing_type, scrape_date
