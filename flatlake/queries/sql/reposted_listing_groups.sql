WITH RECURSIVE seen AS (
    SELECT DISTINCT listing_type, listing_id, area, location_detail, size_numeric, bedrooms_numeric, title, price_numeric
    FROM silver_rows WHERE listing_id <> ''
), links AS (
    SELECT DISTINCT a.listing_type, a.listing_id, b.listing_id AS other
    FROM seen a JOIN seen b USING (listing_type, area, size_numeric)
    WHERE a.area <> '' AND a.size_numeric > 0
      AND a.location_detail IS NOT DISTINCT FROM b.location_detail
      AND a.bedrooms_numeric IS NOT DISTINCT FROM b.bedrooms_numeric
      AND (a.title = b.title AND a.title <> '' OR a.price_numeric = b.price_numeric AND a.price_numeric > 0)
), reached AS (
    SELECT listing_type, listing_id, listing_id AS member FROM seen
    UNION
    SELECT reached.listing_type, reached.listing_id, links.other
    FROM reached JOIN links ON links.listing_type = reached.listing_type AND links.listing_id = reached.member
)
SELECT listing_type, listing_id, min(member) AS group_id, count(*) AS group_size
FROM reached
GROUP BY listing_type, listing_id
