-- uses: catalog_daily_filled, days_of_supply_location, warehouse_names
WITH observed AS (
    SELECT msa, variant_id, count(*) AS observations, list_sort(list(last_7_days_sku_sales)) AS weeks
    FROM days_of_supply_location ANTI JOIN warehouse_names USING (inventory_location)
    GROUP BY ALL
)
SELECT msa, variant_id, qty_per_bin, qty_of_bins, observations,
       weeks[(95 * observations + 99) // 100] AS peak_week_sales,
       greatest(ceil(peak_week_sales / qty_per_bin), 1)::BIGINT AS suggested_bins,
       suggested_bins - qty_of_bins AS bin_change
FROM catalog_daily_filled
JOIN observed USING (msa, variant_id)
WHERE date = DATE '2020-11-15' AND qty_per_bin > 0
