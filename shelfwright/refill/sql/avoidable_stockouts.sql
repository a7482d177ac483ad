-- uses: store_needs
SELECT date_trunc('week', date)::DATE AS week_start, inventory_location, msa, count(*) AS shelf_days,
       count(*) FILTER (inventory_quantity <= 0) AS empty_days,
       count(*) FILTER (inventory_quantity <= 0 AND supply > 0) AS avoidable_days,
       avoidable_days / nullif(empty_days, 0) AS avoidable_share
FROM store_needs
WHERE inventory_quantity IS NOT NULL
GROUP BY 1, 2, 3
