-- uses: stamped_updates
SELECT location_id, utc_time AS silent_from,
       lead(utc_time) OVER (PARTITION BY location_id ORDER BY utc_time) AS silent_until,
       date_diff('second', utc_time, coalesce(silent_until, TIMESTAMP '2020-11-16 04:30:00'))
           AS silent_seconds
FROM (SELECT DISTINCT location_id, utc_time FROM stamped_updates)
QUALIFY silent_seconds > 86400
