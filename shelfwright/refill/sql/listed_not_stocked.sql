-- uses: daily_inventory, catalog_daily_filled, warehouse_names
SELECT date, inventory_location, variant_id, msa, qty_of_bins::BIGINT * qty_per_bin AS target_quantity
FROM (SELECT DISTINCT date, inventory_location, msa FROM daily_inventory WHERE date <= DATE '2020-11-15')
ANTI JOIN warehouse_names USING (inventory_location)
JOIN catalog_daily_filled USING (date, msa)
ANTI JOIN daily_inventory USING (date, inventory_location, variant_id)
