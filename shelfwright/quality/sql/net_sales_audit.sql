-- uses: daily_sku_sales, order_line_facts
WITH settled AS (
    SELECT (created_at - INTERVAL 4 HOUR)::DATE AS local_order_date, schema_src, variant_id,
           sum(quantity - refund_quantity)::BIGINT AS units
    FROM order_line_facts
    WHERE NOT cancelled AND local_order_date >= DATE '2020-09-09'
    GROUP BY ALL
)
SELECT local_order_date, schema_src, variant_id, coalesce(sku_sales_quantity, 0) AS reported_quantity,
       coalesce(units, 0) AS settled_quantity, reported_quantity - settled_quantity AS difference
FROM daily_sku_sales
FULL JOIN settled USING (local_order_date, schema_src, variant_id)
WHERE variant_id IS NOT NULL AND difference != 0
