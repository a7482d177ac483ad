-- uses: daily_market_stock_sales, unlocated_sales_grid
SELECT date, date - 7 AS last_7_days_begin, * EXCLUDE (date) FROM daily_market_stock_sales
UNION
SELECT date, date - 7, day_of_week, 'MIA-blanks', 'Miami', variant_id, NULL, sku_sales_quantity
FROM unlocated_sales_grid
