WITH homes AS (
    SELECT *, price / size_numeric AS per_m2 FROM model_rows WHERE size_numeric > 0 AND area <> 'unknown'
)
SELECT area, compound_final, count(*) AS row_count, avg(per_m2) AS compound_price_per_m2,
       (SELECT count(*) FROM homes o WHERE o.area = h.area AND o.is_compound = 0) AS outside_rows,
       (SELECT avg(o.per_m2) FROM homes o WHERE o.area = h.area AND o.is_compound = 0) AS outside_price_per_m2,
       avg(per_m2) / (SELECT avg(o.per_m2) FROM homes o WHERE o.area = h.area AND o.is_compound = 0) AS premium_ratio
FROM homes h WHERE compound_final <> 'no_compound'
GROUP BY area, compound_final
