-- uses: daily_market_stock_sales
SELECT local_order_date, schema_src, variant_id, sku_sales_quantity,
       CASE WHEN local_order_date NOT IN (SELECT date FROM reference_calendar) THEN 'outside_calendar'
            WHEN variant_id NOT IN (SELECT id FROM product_variants) THEN 'unknown_variant'
            ELSE 'no_stock_record'
       END AS reason
FROM daily_sku_sales
ANTI JOIN (SELECT *, date AS local_order_date FROM daily_market_stock_sales)
    USING (local_order_date, schema_src, variant_id)
WHERE variant_id IS NOT NULL
