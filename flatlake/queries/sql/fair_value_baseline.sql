SELECT row_id, url, area, price, is_train,
       coalesce(avg(price) FILTER (is_train) OVER (PARTITION BY size_bin), avg(price) FILTER (is_train) OVER ()) AS prediction,
       round((price - prediction) / prediction * 100, 2) AS fair_value_score
FROM model_rows JOIN train_test_split USING (row_id)
