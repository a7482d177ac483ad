-- uses: order_location_override
SELECT timezone('America/New_York', timezone('UTC', created_at))::DATE AS local_order_date,
       sales_location_id, count(*) AS count_of_orders
FROM order_location_override
WHERE created_at IS NOT NULL
GROUP BY ALL
