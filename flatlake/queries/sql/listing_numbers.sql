WITH texts AS (
    SELECT row_id,
           regexp_replace(size, '[^0-9]', '', 'g') AS size_text,
           regexp_replace(bedrooms, '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS bedrooms_text,
           regexp_replace(bathrooms, '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS bathrooms_text,
           regexp_replace(price, '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS price_text,
           regexp_replace(price, '[^0-9.]', '', 'g') AS stripped_text
    FROM bronze_listings
)
SELECT row_id,
       try_cast(size_text AS INTEGER) AS size_numeric,
       CASE WHEN regexp_full_match(bedrooms_text, '[+-]?[0-9]+') THEN try_cast(bedrooms_text AS INTEGER) END AS bedrooms_numeric,
       CASE WHEN regexp_full_match(bathrooms_text, '[+-]?[0-9]+') THEN try_cast(bathrooms_text AS INTEGER) END AS bathrooms_numeric,
       CASE WHEN regexp_full_match(price_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(try_cast(price_text AS DOUBLE))
            THEN try_cast(price_text AS DOUBLE) END AS price_numeric,
       CASE WHEN regexp_full_match(stripped_text, '[0-9]+\.?[0-9]*|\.[0-9]+') AND isfinite(try_cast(stripped_text AS DOUBLE))
            THEN try_cast(stripped_text AS DOUBLE) END AS price_stripped
FROM texts
