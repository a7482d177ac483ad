SELECT _sdc_source_key_id AS order_id, id AS line_id, variant_id, quantity
FROM order_lines
WHERE variant_id IS NOT NULL
GROUP BY ALL
