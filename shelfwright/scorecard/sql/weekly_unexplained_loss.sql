-- uses: daily_market_stock_sales
WITH weeks AS (
    SELECT date_trunc('week', date)::DATE AS week_start, schema_src, variant_id,
           sum(sku_sales_quantity)::BIGINT AS units_sold
    FROM daily_market_stock_sales
    GROUP BY ALL
)
SELECT week_start, schema_src, variant_id, opening.inventory_quantity AS opening_quantity, units_sold,
       closing.inventory_quantity AS closing_quantity,
       opening_quantity - units_sold - closing_quantity AS unexplained_loss
FROM weeks
JOIN daily_market_stock_sales AS opening USING (schema_src, variant_id)
JOIN daily_market_stock_sales AS closing USING (schema_src, variant_id)
WHERE opening.date = week_start - 1 AND closing.date = week_start + 6 AND unexplained_loss > 0
