-- uses: stamped_updates
WITH versions AS (
    SELECT 'products' AS table_name, id, count(*) AS copies FROM products GROUP BY id, product_type, title
    UNION ALL
    SELECT 'product_variants', id, count(*) FROM product_variants
    GROUP BY id, _sdc_source_key_id, inventory_item_id, sku
    UNION ALL
    SELECT 'locations', id, count(*) FROM locations GROUP BY id, name
    UNION ALL
    SELECT 'shop_orders', id, count(*) FROM shop_orders
    GROUP BY id, created_at, cancelled_at, schema_src, location_id, customer__first_name, customer__last_name
    UNION ALL
    SELECT 'order_lines', id, count(*) FROM order_lines GROUP BY id, _sdc_source_key_id, variant_id, quantity
    UNION ALL
    SELECT 'refund_lines', id, count(*) FROM refund_lines GROUP BY id, line_item_id, quantity
    UNION ALL
    SELECT 'inventory_levels', NULL, count(*) FROM inventory_levels
    GROUP BY inventory_item_id, location_id, updated_at, available, current_indicator, schema_src
), totals AS (
    SELECT table_name, coalesce(sum(copies), 0) AS total_rows, total_rows - count(copies) AS repeated,
           coalesce(sum(copies) FILTER (rivals > 1), 0) AS conflicting
    FROM (
        VALUES ('products'), ('product_variants'), ('locations'), ('shop_orders'), ('order_lines'),
               ('refund_lines'), ('inventory_levels')
    ) AS checked (table_name)
    LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY table_name, id) AS rivals FROM versions)
        USING (table_name)
    GROUP BY table_name
), failures (table_name, check_name, failed_rows) AS (
    SELECT table_name, 'repeated_row', repeated FROM totals
    UNION ALL
    SELECT table_name, 'conflicting_id', conflicting FROM totals WHERE table_name != 'inventory_levels'
    UNION ALL
    SELECT 'inventory_levels', 'invalid_stamp', count(*) - (SELECT count(*) FROM stamped_updates)
    FROM inventory_levels
    UNION ALL
    SELECT 'inventory_levels', 'unknown_item', count(*)
    FROM inventory_levels ANTI JOIN product_variants USING (inventory_item_id)
    UNION ALL
    SELECT 'inventory_levels', 'unknown_location', count(*)
    FROM inventory_levels ANTI JOIN locations ON id = location_id
    UNION ALL
    SELECT 'inventory_levels', 'unmapped_shop', count(*)
    FROM inventory_levels ANTI JOIN report_rules ON rule_kind = 'shop_market' AND match_text = schema_src
    UNION ALL
    SELECT 'product_variants', 'unknown_product', count(*)
    FROM product_variants ANTI JOIN products ON products.id = _sdc_source_key_id
    UNION ALL
    SELECT 'order_lines', 'unknown_order', count(*)
    FROM order_lines ANTI JOIN shop_orders ON shop_orders.id = _sdc_source_key_id
    UNION ALL
    SELECT 'order_lines', 'unknown_variant', count(variant_id)
    FROM order_lines ANTI JOIN product_variants ON product_variants.id = variant_id
    UNION ALL
    SELECT 'refund_lines', 'unknown_line', count(*)
    FROM refund_lines ANTI JOIN order_lines ON order_lines.id = line_item_id
)
SELECT table_name, check_name, failed_rows::BIGINT AS failed_rows, total_rows::BIGINT AS total_rows
FROM failures
JOIN totals USING (table_name)
