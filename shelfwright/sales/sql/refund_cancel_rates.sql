-- uses: order_line_facts
SELECT schema_src, variant_id, count(DISTINCT order_id) AS order_count,
       count(DISTINCT order_id) FILTER (cancelled) AS cancelled_orders,
       cancelled_orders / order_count AS cancel_rate,
       coalesce(sum(quantity) FILTER (NOT cancelled), 0)::BIGINT AS units_sold,
       coalesce(sum(refund_quantity) FILTER (NOT cancelled), 0)::BIGINT AS units_refunded,
       CASE WHEN units_sold > 0 THEN units_refunded / units_sold END AS refund_rate
FROM order_line_facts
WHERE variant_id IS NOT NULL
GROUP BY schema_src, variant_id
