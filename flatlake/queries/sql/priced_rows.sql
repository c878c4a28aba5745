-- The sale rows above the price floor, with filled rooms, and whether each is its offer's first.
SELECT row_id, listing_id, url, scrape_date, named_area AS area, price_stripped AS price, size_numeric, size_bin,
       coalesce(bedrooms_numeric, round(avg(bedrooms_numeric) OVER (PARTITION BY size_bin))) AS bedrooms_filled,
       coalesce(bathrooms_numeric, round(avg(bathrooms_numeric) OVER (PARTITION BY size_bin))) AS bathrooms_filled,
       is_compound, compound_raw,
       CASE WHEN compound_raw IS NULL THEN 'no_compound'
            WHEN count(*) OVER (PARTITION BY compound_raw) >= 10 THEN compound_raw
            ELSE 'other_compound' END AS compound_final,
       row_id = min(row_id) OVER (PARTITION BY listing_id, price_stripped) AS is_first
FROM silver_rows WHERE listing_type = 'sale' AND price_stripped > 200000
