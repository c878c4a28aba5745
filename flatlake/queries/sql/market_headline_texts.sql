SELECT min_listings, format('{:,}', total_listings) AS total_listings, avg_price_text AS avg_price,
       coalesce(format('{:,}', (
           SELECT round_even(sum(g.avg_price * listing_count) / sum(listing_count), 0)::HUGEINT
           FROM gold_sale_by_area g
           WHERE area <> 'unknown' AND listing_count >= min_listings AND g.avg_price IS NOT NULL
       )) || ' EGP', 'N/A') AS avg_price_weighted,
       coalesce(priciest_area, 'N/A') AS priciest_area,
       coalesce(format('{:,}', round_even(priciest_price_per_m2, 0)::HUGEINT) || ' EGP/m²', 'N/A')
           AS priciest_price_per_m2,
       coalesce(printf('%.2f%%', best_yield_percent), 'N/A') AS best_yield,
       coalesce(printf('%.2f%%', avg_yield_percent), 'N/A') AS avg_yield
FROM market_overview_kpis JOIN rental_yield_kpis USING (min_listings)
