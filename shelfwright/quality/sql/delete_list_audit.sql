-- uses: inventory_enriched
WITH reported AS (
    SELECT DISTINCT inventory_location, variant_id, updated_at AS inventory_update_utc_timestamp,
           true AS in_feed
    FROM stamped_updates
    JOIN dim_variants USING (inventory_item_id)
    JOIN location_names USING (location_id)
), deleted AS (
    SELECT inventory_location, variant_id, inventory_update_utc_timestamp, count(*) AS records
    FROM inventory_enriched
    GROUP BY ALL
)
SELECT entries.*, coalesce(records, 0) AS deleted_records,
       CASE WHEN inventory_location || variant_id || inventory_update_utc_timestamp IS NULL THEN 'incomplete'
            WHEN records > 0 THEN 'deletes'
            WHEN in_feed THEN 'not_needed'
            ELSE 'unmatched'
       END AS outcome
FROM (SELECT *, count(*) AS times_listed FROM wrong_history GROUP BY ALL) AS entries
LEFT JOIN reported USING (inventory_location, variant_id, inventory_update_utc_timestamp)
LEFT JOIN deleted USING (inventory_location, variant_id, inventory_update_utc_timestamp)
