-- uses: daily_location_orders
SELECT *,
       (SELECT sum(count_of_orders)::BIGINT
        FROM daily_location_orders AS recent
        WHERE recent.sales_location_id = today.sales_location_id
          AND today.local_order_date - recent.local_order_date BETWEEN 0 AND 7) AS last_7_day_sales
FROM daily_location_orders AS today
