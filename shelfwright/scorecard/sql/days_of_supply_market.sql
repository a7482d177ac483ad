-- uses: daily_market_stock_sales
SELECT *,
       CASE WHEN inventory_quantity IS NOT NULL AND last_7_days_sku_sales > 0
            THEN 7 * greatest(inventory_quantity, 0) / last_7_days_sku_sales
       END AS days_of_supply
FROM (
    SELECT today.date, today.schema_src, today.msa, today.variant_id, today.inventory_quantity,
           sum(earlier.sku_sales_quantity)::BIGINT AS last_7_days_sku_sales
    FROM daily_market_stock_sales AS today
    LEFT JOIN daily_market_stock_sales AS earlier
        ON earlier.schema_src = today.schema_src AND earlier.variant_id = today.variant_id
       AND earlier.date >= today.date - 7 AND earlier.date < today.date
    GROUP BY ALL
)
WHERE variant_id IS NOT NULL AND date >= DATE '2020-09-16'
