WITH runs AS (
    SELECT DISTINCT date_trunc('month', landed_at)::DATE AS run_month FROM bronze_listings
), loaded AS (
    SELECT * FROM runs JOIN parsed_cards ON landed_at < run_month + INTERVAL 1 MONTH
    WHERE listing_type = 'sale'
    QUALIFY row_id = min(row_id) OVER (PARTITION BY run_month, scrape_date, url, price)
)
SELECT run_month, named_area AS area, count(*) AS listing_count, avg(price_numeric) AS avg_price,
       avg(price_per_m2) AS avg_price_per_m2
FROM loaded
GROUP BY run_month, named_area
