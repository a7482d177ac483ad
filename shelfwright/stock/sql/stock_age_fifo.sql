-- uses: stock_readings
WITH changes AS (
    SELECT *, greatest(available, 0) - greatest(previous_quantity, 0) AS change
    FROM stock_readings
    WHERE utc_time <= TIMESTAMP '2020-11-16 04:30:00'
), lots AS (
    SELECT *,
           least(
               change,
               sum(greatest(change, 0)) OVER (shelf ORDER BY utc_time) - sum(greatest(-change, 0)) OVER shelf
           ) AS units
    FROM changes
    WINDOW shelf AS (PARTITION BY inventory_item_id, location_id)
)
SELECT inventory_item_id, location_id, sum(units)::BIGINT AS on_hand, count(*) AS lots,
       min(utc_time) AS oldest_received_at,
       sum(units * date_diff('second', utc_time, TIMESTAMP '2020-11-16 04:30:00')) / sum(units) / 86400
           AS mean_age_days
FROM lots
WHERE units > 0
GROUP BY ALL
