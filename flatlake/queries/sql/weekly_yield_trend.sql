WITH weeks AS (
    SELECT listing_type, area, week_start, count(*) AS listings, avg(price_numeric) AS mean_price
    FROM silver_rows WHERE price_numeric > 0 AND named_area <> 'unknown'
    GROUP BY ALL
)
SELECT sale.area, sale.week_start, sale.listings AS listing_count, sale.mean_price AS avg_price,
       rent.week_start AS rent_week, rent.mean_price AS avg_monthly_rent,
       rent.mean_price * 12 / sale.mean_price * 100 AS rental_yield_percent
FROM (SELECT * FROM weeks WHERE listing_type = 'sale') sale
ASOF LEFT JOIN (SELECT * FROM weeks WHERE listing_type = 'rent') rent
    ON sale.area = rent.area AND sale.week_start >= rent.week_start
