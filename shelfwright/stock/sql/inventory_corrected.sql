-- uses: inventory_enriched
SELECT *
FROM inventory_enriched
ANTI JOIN wrong_history USING (inventory_location, variant_id, inventory_update_utc_timestamp)
UNION ALL BY NAME
SELECT * FROM inventory_backfill
