-- uses: stamped_updates
SELECT *,
       CASE WHEN coalesce(updated_at, '') = '' THEN 'missing'
            WHEN regexp_full_match(updated_at, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]\d\d:\d\d') THEN 'bad_time'
            ELSE 'bad_format'
       END AS reason
FROM inventory_levels
ANTI JOIN stamped_updates USING (updated_at)
