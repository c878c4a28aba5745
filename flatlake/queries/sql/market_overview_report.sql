SELECT area, (row_number() OVER (ORDER BY listing_count DESC, area))::INTEGER AS rank_no, listing_count,
       try_cast(round_even(avg_price, 0) AS BIGINT) AS avg_price,
       try_cast(round_even(avg_price_per_m2, 0) AS BIGINT) AS avg_price_per_m2
FROM gold_sale_by_area WHERE area <> 'unknown' AND listing_count >= 5
