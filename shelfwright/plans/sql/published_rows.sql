-- The three reporting tables in one.
-- uses: daily_location_inventory, replenishment_report, score_card
SELECT 'daily_location_inventory' AS table_name, date, msa, variant_id, inventory_quantity,
       qty_replenishment AS measure
FROM daily_location_inventory
UNION ALL
SELECT 'replenishment_report', date, msa, variant_id, inventory_quantity, qty_replenishment
FROM replenishment_report
UNION ALL
SELECT 'score_card', date, msa, variant_id, inventory_quantity, last_7_days_sku_sales FROM score_card
