-- uses: days_of_supply_location, warehouse_names
SELECT inventory_location, variant_id, msa,
       max(days.inventory_quantity) FILTER (date = DATE '2020-11-15') AS inventory_quantity,
       max(date) FILTER (sku_sales_quantity > 0) AS last_sale_date
FROM days_of_supply_location AS days
ANTI JOIN warehouse_names USING (inventory_location)
WHERE date <= DATE '2020-11-15'
GROUP BY inventory_location, variant_id, msa
HAVING count(*) FILTER (
    date > DATE '2020-11-15' - 28 AND days.inventory_quantity > 0 AND sku_sales_quantity <= 0
) = 28
