-- uses: placed_orders, lines_distinct, refunds_distinct
SELECT local_order_date, sales_location_id, variant_id,
       sum(coalesce(quantity, 0) - coalesce(refund_quantity, 0))::BIGINT AS sku_sales_quantity
FROM (
    SELECT DISTINCT id AS order_id, schema_src, local_order_date, sales_location_id
    FROM placed_orders
    WHERE cancelled_at IS NULL AND local_order_date >= DATE '2020-09-09'
)
LEFT JOIN lines_distinct USING (order_id)
LEFT JOIN refunds_distinct USING (line_id)
GROUP BY ALL
