-- Every order row with its selling location and sales day.
SELECT shop_orders.*, customer__first_name || ' ' || customer__last_name AS customer_name,
       coalesce(till.location_id, shop_orders.location_id) AS sales_location_id,
       till.location_id IS NOT NULL AS overridden,
       (created_at - INTERVAL 4 HOUR)::DATE AS local_order_date
FROM shop_orders
LEFT JOIN report_rules AS till
    ON rule_kind = 'customer_location' AND match_text = customer__first_name || ' ' || customer__last_name
