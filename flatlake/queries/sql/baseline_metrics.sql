SELECT count(*) FILTER (is_train) AS train_rows, count(*) FILTER (NOT is_train) AS test_rows,
       sqrt(avg((price - prediction) ** 2) FILTER (NOT is_train)) AS rmse,
       1 - rmse ** 2 / nullif(var_pop(price) FILTER (NOT is_train), 0) AS r2
FROM fair_value_baseline
