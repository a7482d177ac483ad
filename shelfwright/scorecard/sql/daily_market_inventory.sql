-- uses: daily_inventory
SELECT date, day_of_week, schema_src, variant_id, sum(inventory_quantity)::BIGINT AS inventory_quantity
FROM daily_inventory
GROUP BY ALL
