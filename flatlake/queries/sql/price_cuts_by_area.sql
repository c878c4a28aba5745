WITH places AS (
    SELECT listing_type, listing_id, first(named_area ORDER BY scrape_date DESC, row_id DESC) AS area
    FROM parsed_cards WHERE listing_id <> '' AND price_numeric > 0
    GROUP BY listing_type, listing_id
), listings AS (
    SELECT listing_type, listing_id, min(cut.scrape_date) - min(step.scrape_date) AS days_to_cut,
           arg_min(cut_percent, cut.scrape_date) AS first_cut
    FROM daily_price_steps step LEFT JOIN stream_price_cuts cut USING (listing_type, listing_id)
    GROUP BY listing_type, listing_id
)
SELECT listing_type, area, count(*) AS listing_count, count(first_cut) AS cut_listings,
       avg(first_cut) AS avg_first_cut_percent, avg(days_to_cut) AS avg_days_to_first_cut
FROM listings JOIN places USING (listing_type, listing_id)
GROUP BY listing_type, area
