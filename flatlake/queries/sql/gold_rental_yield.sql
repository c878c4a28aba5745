SELECT *, avg_monthly_rent * 12 / nullif(avg_price, 0) * 100 AS rental_yield_percent
FROM gold_sale_by_area JOIN gold_rent_by_area USING (area)
WHERE area <> 'unknown'
