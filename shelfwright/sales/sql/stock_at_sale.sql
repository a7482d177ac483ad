-- uses: order_line_facts, stock_readings
WITH sold AS (
    SELECT *, (SELECT min(inventory_item_id) FROM product_variants WHERE id = variant_id) AS item_id
    FROM order_line_facts
    WHERE NOT cancelled
)
SELECT line_id, variant_id, item_id AS inventory_item_id, sales_location_id, created_at, quantity,
       utc_time AS reading_at, available AS stock_before, quantity > available AS oversold
FROM sold
LEFT JOIN stock_readings
    ON inventory_item_id = item_id AND location_id = sales_location_id
   AND utc_time <= created_at AND created_at < coalesce(next_time, 'infinity')
