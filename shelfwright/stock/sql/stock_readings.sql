-- One level per item, location and second, with the readings before and after it.
-- uses: stamped_updates
SELECT *,
       lag(available) OVER shelf AS previous_quantity,
       lead(available) OVER shelf AS next_quantity,
       lead(utc_time) OVER shelf AS next_time
FROM (
    SELECT inventory_item_id, location_id, utc_time, updated_at, available
    FROM stamped_updates
    WHERE available IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY inventory_item_id, location_id, utc_time ORDER BY available DESC, updated_at DESC
    ) = 1
)
WINDOW shelf AS (PARTITION BY inventory_item_id, location_id ORDER BY utc_time)
