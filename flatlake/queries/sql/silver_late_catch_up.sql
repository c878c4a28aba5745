SELECT row_id, listing_type, scrape_date, url, price, size_numeric, area, copies FROM silver_rows
