-- uses: null_location_sales, reference_calendar
WITH variants AS (
    SELECT DISTINCT variant_id
    FROM null_location_sales
    WHERE local_order_date >= (SELECT min(date) FROM reference_calendar)
      AND local_order_date <= (SELECT max(date) FROM reference_calendar)
)
SELECT date, day_of_week, variants.variant_id, coalesce(sku_sales_quantity, 0) AS sku_sales_quantity
FROM reference_calendar
LEFT JOIN variants ON true
LEFT JOIN null_location_sales AS sold ON local_order_date = date AND sold.variant_id = variants.variant_id
