-- uses: days_of_supply_location
SELECT inventory_location, variant_id,
       count(*) FILTER (inventory_quantity > 0) AS in_stock_days,
       count(*) FILTER (inventory_quantity <= 0) AS out_days,
       avg(sku_sales_quantity) FILTER (inventory_quantity > 0) AS daily_rate,
       (sum(sku_sales_quantity) FILTER (inventory_quantity <= 0))::BIGINT AS sold_while_out,
       greatest(daily_rate * out_days - sold_while_out, 0) AS lost_units
FROM days_of_supply_location
GROUP BY inventory_location, variant_id
HAVING in_stock_days > 0 AND out_days > 0
