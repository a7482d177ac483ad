-- uses: placed_orders
SELECT id AS order_id, created_at, customer_name, sales_location_id, overridden
FROM placed_orders
WHERE sales_location_id IS NOT NULL
