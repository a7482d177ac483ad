-- uses: placed_orders
SELECT date_trunc('hour', created_at) AS hour_start, schema_src, sales_location_id,
       count(DISTINCT id) AS order_count,
       count(DISTINCT id) FILTER (cancelled_at IS NOT NULL) AS cancelled_count
FROM placed_orders
WHERE created_at IS NOT NULL
GROUP BY ALL
