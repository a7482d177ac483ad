-- uses: stock_readings
WITH waits AS (
    SELECT emptied.location_id, date_diff('second', emptied.utc_time, refilled.utc_time) AS wait
    FROM (FROM stock_readings WHERE available <= 0 AND previous_quantity > 0) AS emptied
    ASOF LEFT JOIN (FROM stock_readings WHERE available > 0) AS refilled
        ON emptied.inventory_item_id = refilled.inventory_item_id
       AND emptied.location_id = refilled.location_id AND emptied.utc_time < refilled.utc_time
), ordered AS (
    SELECT location_id, count(*) AS stockouts, count(wait) AS ended, list(wait ORDER BY wait) AS sorted
    FROM waits
    GROUP BY location_id
)
SELECT location_id, stockouts, stockouts - ended AS still_out,
       sorted[(50 * ended + 99) // 100] AS median_wait_seconds,
       sorted[(90 * ended + 99) // 100] AS p90_wait_seconds,
       sorted[ended] AS max_wait_seconds
FROM ordered
