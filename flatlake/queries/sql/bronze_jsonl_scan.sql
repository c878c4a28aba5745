WITH dated AS (
    SELECT line_id, file_name, line_text,
           try_cast(regexp_extract(file_name, '^listings_(?:sale|rent)_(\d{4}-\d\d-\d\d)\.jsonl$', 1) AS DATE) AS scrape_date
    FROM bronze_lines
), classified AS (
    SELECT *,
           CASE WHEN scrape_date IS NULL THEN 'stray'
                WHEN regexp_full_match(line_text, '[ \t\r\n]*') THEN 'blank'
                WHEN json_valid(line_text) AND regexp_full_match(line_text, '(?s)\s*\{.*') THEN 'ok'
                ELSE 'malformed' END AS status,
           CASE WHEN status = 'ok' THEN line_text END AS record
    FROM dated
)
SELECT line_id, status,
       CASE WHEN status <> 'stray' THEN split_part(file_name, '_', 2) END AS listing_type,
       scrape_date,
       record ->> 'price' AS price, record ->> 'title' AS title, record ->> 'size' AS size,
       record ->> 'bedrooms' AS bedrooms, record ->> 'bathrooms' AS bathrooms, record ->> 'url' AS url
FROM classified
