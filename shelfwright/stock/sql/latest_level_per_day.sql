-- uses: stamped_updates
SELECT inventory_item_id, location_id, utc_time::DATE AS utc_date, updated_at,
       available AS inventory_quantity, current_indicator AS current_inventory_indicator, schema_src
FROM stamped_updates
QUALIFY row_number() OVER (
    PARTITION BY inventory_item_id, location_id, utc_time::DATE
    ORDER BY updated_at DESC, available DESC NULLS LAST, current_indicator DESC NULLS LAST, schema_src DESC
) = 1
