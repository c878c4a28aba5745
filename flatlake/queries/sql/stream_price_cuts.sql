SELECT *, (previous_price - price) / previous_price * 100 AS cut_percent
FROM daily_price_steps WHERE price * 20 <= previous_price * 19
