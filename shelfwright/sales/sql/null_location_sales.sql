-- uses: daily_location_sku_sales
SELECT * EXCLUDE (sales_location_id) FROM daily_location_sku_sales WHERE sales_location_id IS NULL
