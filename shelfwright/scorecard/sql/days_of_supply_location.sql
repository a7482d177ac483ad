-- uses: daily_inventory, daily_location_sku_sales
SELECT *,
       CASE WHEN inventory_quantity IS NOT NULL AND last_7_days_sku_sales > 0
            THEN 7 * greatest(inventory_quantity, 0) / last_7_days_sku_sales
       END AS days_of_supply
FROM (
    SELECT date, inventory_location, location_id, msa, stock.variant_id, inventory_quantity,
           coalesce(sum(sold.sku_sales_quantity) FILTER (local_order_date = date), 0)::BIGINT
               AS sku_sales_quantity,
           coalesce(sum(sold.sku_sales_quantity) FILTER (local_order_date < date), 0)::BIGINT
               AS last_7_days_sku_sales
    FROM daily_inventory AS stock
    LEFT JOIN daily_location_sku_sales AS sold
        ON sales_location_id = location_id AND sold.variant_id = stock.variant_id
       AND local_order_date >= date - 7 AND local_order_date <= date
    GROUP BY ALL
)
WHERE inventory_location IS NOT NULL AND variant_id IS NOT NULL AND date >= DATE '2020-09-16'
