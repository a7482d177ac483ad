-- uses: daily_location_inventory, trailing_location_orders
SELECT date, shelf.msa, inventory_location, location_id, variant_id, shelf.inventory_quantity,
       qty_replenishment, coalesce(last_7_day_sales, 0) AS last_7_day_sales
FROM daily_location_inventory AS shelf
JOIN daily_inventory USING (date, inventory_location, variant_id)
LEFT JOIN trailing_location_orders ON local_order_date = date AND sales_location_id = location_id
