-- uses: stock_readings
SELECT inventory_item_id, location_id, utc_time::DATE AS utc_date, count(*) AS readings,
       arg_min(coalesce(previous_quantity, available), utc_time) AS opening_quantity,
       sum(greatest(available - previous_quantity, 0))::BIGINT AS units_in,
       sum(greatest(previous_quantity - available, 0))::BIGINT AS units_out,
       arg_max(available, utc_time) AS closing_quantity
FROM stock_readings
GROUP BY ALL
