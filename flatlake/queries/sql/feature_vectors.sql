WITH areas AS (
    SELECT label AS area, label_index AS area_index, count(*) OVER () AS area_count
    FROM category_index WHERE feature = 'area'
), compounds AS (
    SELECT label AS compound_final, label_index AS compound_index, count(*) OVER () AS compound_count
    FROM category_index WHERE feature = 'compound_final'
), vectors AS (
    SELECT row_id, price, (area_count + compound_count + 4)::INTEGER AS vector_size,
           [0, 1, 2, 3 + area_index, 3 + area_count, 4 + area_count + compound_index]::INTEGER[] AS all_slots,
           [size_numeric, bedrooms_numeric, bathrooms_numeric, 1, is_compound, 1]::DOUBLE[] AS all_values
    FROM model_rows JOIN areas USING (area) JOIN compounds USING (compound_final)
)
SELECT row_id, price, vector_size,
       list_where(all_slots, [value <> 0 FOR value IN all_values]) AS slots,
       [value FOR value IN all_values IF value <> 0] AS slot_values
FROM vectors
