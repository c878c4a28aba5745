SELECT compound_raw, count(*) AS row_count, count(DISTINCT nullif(listing_id, '')) AS listing_count, compound_final
FROM priced_rows
GROUP BY compound_raw, compound_final
