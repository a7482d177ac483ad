-- uses: stock_readings
SELECT inventory_item_id, location_id, utc_time AS event_time,
       CASE WHEN available <= 0 AND previous_quantity > 0 THEN 'out'
            WHEN available > 0 AND previous_quantity <= 0 THEN 'back'
       END AS alert,
       available AS inventory_quantity, previous_quantity
FROM stock_readings
WHERE alert IS NOT NULL
