SELECT card.scrape_date,
       CASE WHEN silver.row_id IS NULL THEN 'same_day_duplicate'
            WHEN card.price_stripped IS NULL THEN 'no_price'
            WHEN card.price_stripped <= 200000 THEN 'below_floor'
            WHEN NOT priced.is_first THEN 'repeated_listing'
            WHEN kept.row_id IS NULL THEN 'missing_input'
            ELSE 'model_row' END AS outcome,
       count(*) AS row_count
FROM parsed_cards card
LEFT JOIN silver_rows silver ON silver.row_id = card.row_id
LEFT JOIN priced_rows priced ON priced.row_id = card.row_id
LEFT JOIN model_rows kept ON kept.row_id = card.row_id
WHERE card.listing_type = 'sale'
GROUP BY ALL
