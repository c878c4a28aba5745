WITH slugs AS (
    SELECT row_id, url, string_split(regexp_extract(url, '(?s)cairo-(.*)/', 1), '-') AS words
    FROM bronze_listings
), places AS (
    SELECT row_id,
           CASE WHEN url IS NOT NULL THEN array_to_string(words[1:3], '-') END AS area,
           CASE WHEN len(words) > 3 THEN array_to_string(words[4:], '-') END AS location_detail,
           regexp_extract(url, 'listing/([0-9]+)-', 1) AS listing_id
    FROM slugs
)
SELECT *,
       CASE WHEN contains(location_detail, 'compound') THEN 1 ELSE 0 END AS is_compound,
       nullif(regexp_extract(location_detail, '(?s)compounds?-(.*)', 1), '') AS compound_raw
FROM places
