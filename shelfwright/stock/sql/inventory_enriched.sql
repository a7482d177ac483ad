-- uses: latest_level_per_day, dim_variants, dim_products, location_names
SELECT updated_at AS inventory_update_utc_timestamp,
       updated_at[:19]::TIMESTAMP + to_hours(updated_at[20:22]::INTEGER) AS inventory_update_local_timestamp,
       inventory_location, location_id, variant_id, sku_id, product_type, product_title,
       inventory_quantity, current_inventory_indicator, schema_src
FROM latest_level_per_day
LEFT JOIN dim_variants USING (inventory_item_id)
LEFT JOIN dim_products USING (product_id)
LEFT JOIN location_names USING (location_id)
