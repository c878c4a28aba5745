WITH RECURSIVE areas AS (
    SELECT area, count(*) AS row_count, regexp_replace(area, '[^0-9]', '', 'g') AS digits
    FROM silver_rows WHERE area <> '' GROUP BY area
), links AS (
    -- levenshtein counts bytes, so this statement holds for ASCII names only.
    SELECT a.area, b.area AS other FROM areas a JOIN areas b USING (digits) WHERE levenshtein(a.area, b.area) = 1
), reached AS (
    SELECT area, area AS member FROM areas
    UNION
    SELECT reached.area, links.other FROM reached JOIN links ON links.area = reached.member
)
SELECT own.area, own.row_count, first(other.area ORDER BY other.row_count DESC, other.area) AS canonical_area,
       count(*) AS group_size, sum(other.row_count)::BIGINT AS group_rows
FROM reached JOIN areas own USING (area) JOIN areas other ON other.area = reached.member
GROUP BY own.area, own.row_count
