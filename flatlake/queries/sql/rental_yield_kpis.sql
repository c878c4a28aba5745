SELECT min_listings::INTEGER AS min_listings, count(area) AS areas_shown,
       max(rental_yield_percent) AS best_yield_percent, avg(rental_yield_percent) AS avg_yield_percent
FROM range(1, 51) slider(min_listings) LEFT JOIN gold_rental_yield ON listing_count >= min_listings
GROUP BY slider.min_listings
