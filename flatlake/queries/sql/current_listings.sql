SELECT listing_type, listing_id, url, area, is_compound, price_numeric, size_numeric, bedrooms_numeric,
       min(scrape_date) OVER listing AS first_seen, max(scrape_date) OVER listing AS last_seen,
       count(*) OVER listing AS sightings
FROM parsed_cards WHERE listing_id <> ''
WINDOW listing AS (PARTITION BY listing_type, listing_id)
QUALIFY row_number() OVER (PARTITION BY listing_type, listing_id ORDER BY scrape_date DESC, row_id DESC) = 1
