-- uses: placed_orders
SELECT DISTINCT local_order_date, schema_src, id AS order_id
FROM placed_orders
WHERE cancelled_at IS NULL AND local_order_date >= DATE '2020-09-09'
