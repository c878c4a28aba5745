WITH spans AS (
    SELECT listing_type, coalesce(nullif(area, ''), 'unknown') AS named_area,
           (least(last_seen, last_judged) - first_seen + 1)::INTEGER AS span,
           last_seen <= last_judged AS is_closed
    FROM current_listings, (SELECT max(scrape_date) - 8 AS last_judged FROM bronze_listings)
    WHERE first_seen <= last_judged
), steps AS (
    SELECT listing_type, named_area, days, count(*) AS at_risk,
           count(*) FILTER (is_closed AND span = days) AS closed_listings
    FROM (SELECT DISTINCT listing_type, named_area, span AS days FROM spans)
    JOIN spans USING (listing_type, named_area)
    WHERE span >= days
    GROUP BY listing_type, named_area, days
)
SELECT listing_type, named_area AS area, days, at_risk, closed_listings,
       product(1 - closed_listings / at_risk) OVER (PARTITION BY listing_type, named_area ORDER BY days)
           AS still_listed_share
FROM steps
