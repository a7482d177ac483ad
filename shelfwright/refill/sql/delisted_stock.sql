-- Each day's catalog is the newest load up to it that is not suspect.
-- uses: daily_inventory, catalog_load_audit, coded_listings, reference_calendar
WITH in_force AS (
    SELECT date, max(load_date) AS load_date
    FROM reference_calendar JOIN catalog_load_audit ON load_date::DATE <= date AND NOT suspect
    WHERE date <= DATE '2020-11-15'
    GROUP BY date
), last_listings AS (
    SELECT DISTINCT ON (variant_id, msa) variant_id, msa, product_name, date AS last_listed
    FROM in_force JOIN coded_listings USING (load_date)
    ORDER BY variant_id, msa, date DESC, qty_of_bins DESC NULLS LAST, qty_per_bin DESC NULLS LAST,
             product_name DESC NULLS LAST
)
SELECT inventory_location, variant_id, msa, product_name, inventory_quantity, last_listed
FROM daily_inventory JOIN last_listings USING (variant_id, msa)
WHERE date = DATE '2020-11-15' AND inventory_quantity > 0 AND last_listed < date
