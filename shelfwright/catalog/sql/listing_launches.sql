-- uses: product_snapshot, days_of_supply_location, warehouse_names
WITH launches AS (
    SELECT variant_id, msa, min(date) AS listed_date
    FROM product_snapshot
    GROUP BY ALL
    HAVING listed_date >= DATE '2020-09-16' AND listed_date > (SELECT min(date) FROM product_snapshot)
), history AS (
    SELECT *, warehouse_names.inventory_location IS NULL AS at_store,
           at_store AND date < listed_date + 28 AS on_trial
    FROM launches JOIN days_of_supply_location USING (variant_id, msa)
    LEFT JOIN warehouse_names USING (inventory_location)
    WHERE date >= listed_date
)
SELECT variant_id, msa, listed_date,
       min(date) FILTER (NOT at_store AND inventory_quantity > 0) AS first_warehouse_date,
       min(date) FILTER (at_store AND inventory_quantity > 0) AS first_store_date,
       min(date) FILTER (at_store AND sku_sales_quantity > 0) AS first_sale_date,
       count(*) FILTER (on_trial) AS trial_store_days,
       coalesce(sum(sku_sales_quantity) FILTER (on_trial), 0)::BIGINT AS trial_units,
       trial_units / nullif(trial_store_days, 0) AS units_per_store_day
FROM launches LEFT JOIN history USING (variant_id, msa, listed_date)
GROUP BY 1, 2, 3
