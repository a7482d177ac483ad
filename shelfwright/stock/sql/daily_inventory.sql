-- uses: inventory_intervals, reference_calendar
SELECT date, day_of_week, inventory_location, coalesce(rule.market, left(inventory_location, 3)) AS msa,
       held.location_id, variant_id, sku_id, product_type, product_title, inventory_quantity,
       current_inventory_indicator, schema_src
FROM inventory_intervals AS held
JOIN reference_calendar ON start_date <= date AND date <= end_date
LEFT JOIN report_rules AS rule ON rule_kind = 'location_market' AND match_text = inventory_location
