-- uses: stamped_updates
SELECT inventory_item_id, location_id, updated_at, local_time AS local_timestamp,
       available AS inventory_quantity, schema_src
FROM stamped_updates
QUALIFY row_number() OVER (
    PARTITION BY inventory_item_id, location_id
    ORDER BY updated_at DESC, available DESC NULLS LAST, schema_src DESC
) = 1
