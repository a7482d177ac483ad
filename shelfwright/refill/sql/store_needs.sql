-- uses: daily_location_inventory, warehouse_names
WITH sites AS (
    SELECT date, msa, variant_id, inventory_location, inventory_quantity, max(qty_replenishment) AS need
    FROM daily_location_inventory
    GROUP BY ALL
), supplies AS (
    SELECT date, msa, variant_id, sum(inventory_quantity)::BIGINT AS held
    FROM sites SEMI JOIN warehouse_names USING (inventory_location)
    WHERE inventory_quantity > 0
    GROUP BY ALL
)
SELECT sites.*, coalesce(held, 0) AS supply
FROM sites
ANTI JOIN warehouse_names USING (inventory_location)
LEFT JOIN supplies USING (date, msa, variant_id)
