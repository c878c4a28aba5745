SELECT row_id, listing_id, ('0x' || md5(coalesce(listing_id, ''))[1:8])::BIGINT AS split_number,
       split_number % 10 < 8 AS is_train
FROM model_rows
