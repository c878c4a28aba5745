WITH first_numbers AS (
    SELECT row_id, size_numeric,
           -- A group of thousands counts only if no further digit follows it.
           regexp_extract(translate(size, '٠١٢٣٤٥٦٧٨٩', '0123456789') || ' ',
                          '([0-9]+(?:,[0-9]{3})*(?:\.[0-9]+)?)[^0-9]', 1) AS number
    FROM parsed_cards
), readings AS (
    SELECT row_id, size_numeric, try_cast(replace(number, ',', '') AS DOUBLE) AS size_read
    FROM first_numbers
)
SELECT row_id, CASE WHEN isfinite(size_read) THEN size_read END AS size_decimal, size_numeric,
       size_decimal IS DISTINCT FROM size_numeric AS differs
FROM readings
