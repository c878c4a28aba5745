SELECT row_id, size_bin,
       coalesce(s.bedrooms_numeric, round(avg_bedrooms_for_bin)) AS bedrooms_numeric,
       coalesce(s.bathrooms_numeric, round(avg_bathrooms_for_bin)) AS bathrooms_numeric,
       s.bedrooms_numeric IS NULL AS bedrooms_is_predicted, s.bathrooms_numeric IS NULL AS bathrooms_is_predicted
FROM silver_rows s JOIN size_bin_averages USING (size_bin)
WHERE listing_type = 'sale'
