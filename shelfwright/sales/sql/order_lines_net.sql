-- uses: orders_distinct, lines_distinct, refunds_distinct
SELECT local_order_date, schema_src, order_id, line_id, variant_id,
       coalesce(quantity, 0) AS sales_quantity, coalesce(refund_quantity, 0) AS refund_quantity
FROM orders_distinct
LEFT JOIN lines_distinct USING (order_id)
LEFT JOIN refunds_distinct USING (line_id)
