-- uses: current_stock, location_names, catalog_daily_filled, warehouse_names
WITH items AS (
    SELECT inventory_item_id, min(id) AS variant_id FROM product_variants GROUP BY ALL
), sites AS (
    SELECT named.*, coalesce(market, left(inventory_location, 3)) AS msa,
           inventory_location IN (FROM warehouse_names) AS is_warehouse
    FROM (
        SELECT location_id, min(inventory_location) AS inventory_location FROM location_names GROUP BY ALL
    ) AS named
    LEFT JOIN report_rules ON rule_kind = 'location_market' AND match_text = inventory_location
)
SELECT inventory_item_id, location_id, variant_id, inventory_location, msa, updated_at, inventory_quantity,
       qty_of_bins::BIGINT * qty_per_bin - inventory_quantity AS qty_replenishment,
       count(*) FILTER (is_warehouse AND inventory_quantity > 0) OVER (PARTITION BY variant_id, msa) > 0
           AS warehouse_has_stock
FROM current_stock
JOIN items USING (inventory_item_id)
JOIN sites USING (location_id)
JOIN catalog_daily_filled USING (variant_id, msa)
WHERE date = (SELECT max(date) FROM catalog_daily_filled)
