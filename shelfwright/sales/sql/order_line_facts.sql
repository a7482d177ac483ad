-- uses: placed_orders
WITH newest_orders AS (
    SELECT id AS order_id, schema_src, created_at, sales_location_id,
           count(cancelled_at) OVER (PARTITION BY id) > 0 AS cancelled
    FROM placed_orders
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY synced_at DESC, created_at DESC NULLS LAST, cancelled_at DESC NULLS LAST, schema_src DESC,
                 location_id DESC NULLS LAST, customer__first_name DESC NULLS LAST,
                 customer__last_name DESC NULLS LAST
    ) = 1
), newest_lines AS (
    SELECT DISTINCT ON (id) id AS line_id, _sdc_source_key_id AS order_id, variant_id, quantity
    FROM order_lines
    ORDER BY id, synced_at DESC, order_id DESC, variant_id DESC NULLS LAST, quantity DESC NULLS LAST
), newest_refunds AS (
    SELECT DISTINCT ON (id) line_item_id AS line_id, quantity
    FROM refund_lines
    ORDER BY id, synced_at DESC, line_item_id DESC, quantity DESC NULLS LAST
)
SELECT line_id, order_id, schema_src, created_at, sales_location_id, cancelled, variant_id,
       coalesce(quantity, 0) AS quantity, coalesce(refunded, 0)::BIGINT AS refund_quantity
FROM newest_lines
JOIN newest_orders USING (order_id)
LEFT JOIN (SELECT line_id, sum(quantity) AS refunded FROM newest_refunds GROUP BY ALL) USING (line_id)
