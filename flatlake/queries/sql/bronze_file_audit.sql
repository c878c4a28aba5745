SELECT file_name, count(*) AS line_count,
       count(*) FILTER (status = 'ok') AS ok_lines,
       count(*) FILTER (status = 'blank') AS blank_lines,
       count(*) FILTER (status = 'malformed') AS malformed_lines,
       count(*) FILTER (status = 'stray') AS stray_lines,
       ok_lines - count(DISTINCT [url, price]) FILTER (status = 'ok') AS repeated_lines,
       count(DISTINCT landed_at) AS deliveries
FROM bronze_lines JOIN bronze_jsonl_scan USING (line_id)
GROUP BY file_name
