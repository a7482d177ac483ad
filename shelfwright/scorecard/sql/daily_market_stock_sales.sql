-- uses: daily_market_inventory, daily_sku_sales
SELECT date, day_of_week, schema_src, market AS msa, variant_id, inventory_quantity,
       coalesce(sku_sales_quantity, 0) AS sku_sales_quantity
FROM daily_market_inventory
LEFT JOIN (SELECT *, local_order_date AS date FROM daily_sku_sales) USING (date, schema_src, variant_id)
LEFT JOIN report_rules ON rule_kind = 'shop_market' AND match_text = schema_src
