WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, i, words[i] AS word,
           CASE WHEN i + 49 <= len(words) THEN array_to_string(words[i:i + 49], ' ') END AS passage
    FROM (SELECT *, unnest(range(1, len(words) + 1)) AS i FROM docs)
), starts AS (
    SELECT doc_id, i, word,
           passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS is_repeat
    FROM places
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY i ROWS 49 PRECEDING) AS is_removed
    FROM starts
)
SELECT doc_id, count(i) AS n_words, count(i) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY i) FILTER (NOT is_removed), '')) AS kept_sha256
FROM docs LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
