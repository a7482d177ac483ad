SELECT line_id, order_id, line_synced_at, order_synced_at
FROM (
    SELECT id AS line_id, _sdc_source_key_id AS order_id, min(synced_at) AS line_synced_at
    FROM order_lines
    GROUP BY ALL
)
LEFT JOIN (SELECT id AS order_id, min(synced_at) AS order_synced_at FROM shop_orders GROUP BY ALL)
    USING (order_id)
WHERE order_synced_at IS NULL OR order_synced_at > line_synced_at + INTERVAL 1 HOUR
