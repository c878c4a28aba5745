SELECT row_id, listing_type, scrape_date, nullif(title, '') AS title, nullif(url, '') AS url,
       nullif(area, '') AS area, size_numeric, price_numeric
FROM silver_rows
