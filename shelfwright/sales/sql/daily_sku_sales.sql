-- uses: order_lines_net
SELECT local_order_date, schema_src, variant_id,
       sum(sales_quantity)::BIGINT AS sales_quantity, sum(refund_quantity)::BIGINT AS refund_quantity,
       sum(sales_quantity - refund_quantity)::BIGINT AS sku_sales_quantity
FROM order_lines_net
GROUP BY ALL
