-- uses: stock_readings
SELECT inventory_item_id, location_id, updated_at, available, previous_quantity, next_quantity,
       EXISTS (
           FROM wrong_history
           JOIN locations ON name = inventory_location
           JOIN product_variants AS variant ON variant.id = variant_id
           WHERE inventory_update_utc_timestamp = reading.updated_at
             AND locations.id = reading.location_id AND variant.inventory_item_id = reading.inventory_item_id
       ) AS listed
FROM stock_readings AS reading
WHERE available > 20 * previous_quantity AND available > 20 * next_quantity AND available > 20
