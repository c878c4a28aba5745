WITH fields AS (
    SELECT scrape_date, line_text,
           unnest(list_distinct(json_keys(line_text) || ['price', 'title', 'size', 'bedrooms', 'bathrooms', 'url'])) AS field_name
    FROM (SELECT * FROM bronze_lines JOIN bronze_jsonl_scan USING (line_id) WHERE status = 'ok')
)
SELECT field_name,
       CASE coalesce(json_type(line_text, '/' || field_name), 'absent')
            WHEN 'absent' THEN 'absent' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
            ELSE 'number' END AS json_type,
       field_name IN ('price', 'title', 'size', 'bedrooms', 'bathrooms', 'url') AS is_expected,
       count(*) AS line_count, min(scrape_date) AS first_date, max(scrape_date) AS last_date
FROM fields
GROUP BY ALL
