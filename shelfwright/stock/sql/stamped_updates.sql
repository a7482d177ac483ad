-- The stock updates with a valid stamp, and the times that it states.
SELECT *, utc_time + to_hours(TRY_CAST(substr(updated_at, 20, 3) AS INTEGER)) AS local_time
FROM (SELECT *, TRY_CAST(left(updated_at, 19) AS TIMESTAMP) AS utc_time FROM inventory_levels)
WHERE utc_time IS NOT NULL
  AND regexp_full_match(updated_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d[+-]\d\d:\d\d')
