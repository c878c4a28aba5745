SELECT row_id, listing_id, url, scrape_date, area, price, size_numeric, size_bin,
       bedrooms_filled AS bedrooms_numeric, bathrooms_filled AS bathrooms_numeric, is_compound, compound_final
FROM priced_rows
WHERE is_first AND size_numeric + bedrooms_filled + bathrooms_filled IS NOT NULL
