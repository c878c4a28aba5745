WITH words AS (
    SELECT row_id, unnest(regexp_extract_all(lower(title), '\p{L}+')) AS word FROM bronze_listings
), winners AS (
    SELECT row_id, lang, count(*) AS hits
    FROM words JOIN language_words USING (word)
    GROUP BY row_id, lang
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY count(*) DESC, lang) = 1
)
SELECT row_id, lang AS title_language, coalesce(hits, 0) AS hits
FROM bronze_listings LEFT JOIN winners USING (row_id)
