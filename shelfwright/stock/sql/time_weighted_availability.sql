-- uses: stock_readings
WITH held AS (
    SELECT *, least(next_time, TIMESTAMP '2020-11-16 04:30:00') AS held_until FROM stock_readings
), pieces AS (
    SELECT location_id, available, midnight::DATE AS utc_date,
           date_diff('second', greatest(utc_time, midnight), least(held_until, midnight + INTERVAL 1 DAY))
               AS seconds
    FROM (
        SELECT *, unnest(generate_series(utc_time::DATE::TIMESTAMP, held_until, INTERVAL 1 DAY)) AS midnight
        FROM held
    )
)
SELECT location_id, utc_date, sum(seconds)::BIGINT AS covered_seconds,
       sum(if(available > 0, seconds, 0))::BIGINT AS in_stock_seconds,
       in_stock_seconds / covered_seconds AS availability
FROM pieces
WHERE seconds > 0
GROUP BY location_id, utc_date
