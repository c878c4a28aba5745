SELECT area, (row_number() OVER (ORDER BY avg_price_per_m2 DESC NULLS LAST, area))::INTEGER AS rank_no,
       listing_count, avg_price_per_m2
FROM gold_sale_by_area WHERE area <> 'unknown' AND listing_count >= 5
QUALIFY rank_no <= 15
