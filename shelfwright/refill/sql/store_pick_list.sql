-- uses: replenishment_report
SELECT date, inventory_location,
       (row_number() OVER (
           PARTITION BY date, inventory_location ORDER BY inventory_quantity > 0, need DESC, variant_id
       ))::INTEGER AS pick_rank,
       msa, variant_id, inventory_quantity, need AS qty_replenishment
FROM (
    SELECT date, inventory_location, msa, variant_id, inventory_quantity, max(qty_replenishment) AS need
    FROM replenishment_report ANTI JOIN warehouse_names USING (inventory_location)
    GROUP BY ALL
)
WHERE need > 0
QUALIFY pick_rank <= 10
