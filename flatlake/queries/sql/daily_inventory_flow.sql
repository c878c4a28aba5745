WITH crawls AS (
    SELECT listing_type, scrape_date,
           coalesce(list(DISTINCT listing_id) FILTER (listing_id <> ''), []) AS ids
    FROM parsed_cards GROUP BY listing_type, scrape_date
), compared AS (
    SELECT *, coalesce(lag(ids) OVER by_day, []) AS previous_ids,
           coalesce(flatten(list(ids) OVER (by_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), []) AS earlier_ids
    FROM crawls
    WINDOW by_day AS (PARTITION BY listing_type ORDER BY scrape_date)
)
SELECT listing_type, scrape_date, len(ids) AS seen,
       seen - len(list_intersect(ids, earlier_ids)) AS new_listings,
       len(list_intersect(ids, previous_ids)) AS stayed,
       seen - new_listings - stayed AS came_back,
       len(previous_ids) - stayed AS gone
FROM compared
