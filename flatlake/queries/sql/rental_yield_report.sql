SELECT area, (row_number() OVER (ORDER BY y.rental_yield_percent DESC NULLS LAST, area))::INTEGER AS rank_no,
       listing_count, try_cast(round_even(avg_price, 0) AS BIGINT) AS avg_price,
       try_cast(round_even(avg_monthly_rent, 0) AS BIGINT) AS avg_monthly_rent,
       round_even(y.rental_yield_percent, 2) AS rental_yield_percent
FROM gold_rental_yield y WHERE listing_count >= 5
