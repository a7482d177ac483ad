-- uses: daily_market_stock_sales
WITH history AS (
    SELECT schema_src, variant_id, count(*) AS days, avg(sku_sales_quantity) AS mean_sales,
           1.65 * stddev_samp(sku_sales_quantity) * sqrt(7) AS safety_stock
    FROM daily_market_stock_sales
    WHERE date <= DATE '2020-11-15' AND inventory_quantity > 0
    GROUP BY ALL
)
SELECT schema_src, variant_id, inventory_quantity, coalesce(days, 0) AS in_stock_days, mean_sales,
       safety_stock, 7 * mean_sales + safety_stock AS reorder_point,
       coalesce(inventory_quantity <= reorder_point, false) AS reorder
FROM daily_market_stock_sales
LEFT JOIN history USING (schema_src, variant_id)
WHERE date = DATE '2020-11-15' AND variant_id IS NOT NULL
