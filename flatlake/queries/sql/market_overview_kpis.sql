SELECT min_listings::INTEGER AS min_listings, coalesce(sum(listing_count), 0)::BIGINT AS total_listings,
       count(area) AS areas_shown, avg(g.avg_price) AS avg_price,
       coalesce(format('{:,}', round_even(avg(g.avg_price), 0)::HUGEINT) || ' EGP', 'N/A') AS avg_price_text,
       first(area ORDER BY avg_price_per_m2 DESC, area) FILTER (avg_price_per_m2 IS NOT NULL) AS priciest_area,
       max(avg_price_per_m2) AS priciest_price_per_m2
FROM range(1, 51) slider(min_listings)
LEFT JOIN gold_sale_by_area g ON area <> 'unknown' AND listing_count >= min_listings
GROUP BY slider.min_listings
