-- uses: daily_market_stock_sales, product_snapshot
SELECT date, date - 7 AS last_7_days_begin, day_of_week, msa, variant_id, inventory_quantity,
       sku_sales_quantity, macro_category, micro_category, lower(target_selection) AS target_selection,
       load_timestamp
FROM daily_market_stock_sales
LEFT JOIN product_snapshot USING (date, variant_id, msa)
