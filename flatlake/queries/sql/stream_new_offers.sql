SELECT DISTINCT listing_type, listing_id, price_stripped AS price
FROM parsed_cards WHERE listing_id <> '' AND price_stripped IS NOT NULL
