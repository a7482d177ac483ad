-- uses: daily_location_inventory
SELECT date, msa, inventory_location, variant_id, inventory_quantity, qty_per_bin, qty_of_bins,
       trunc(10 * inventory_quantity / nullif(qty_per_bin, 0))::BIGINT / 10 AS qty_of_bins_current,
       floor(qty_of_bins - qty_of_bins_current)::BIGINT AS bin_replenishment,
       bin_replenishment * qty_per_bin AS bin_units
FROM daily_location_inventory
