SELECT area, (row_number() OVER (ORDER BY rental_yield_percent DESC NULLS LAST, area))::INTEGER AS rank_no,
       listing_count, rent_listing_count, rental_yield_percent
FROM gold_rental_yield WHERE listing_count >= 5
QUALIFY rank_no <= 15
