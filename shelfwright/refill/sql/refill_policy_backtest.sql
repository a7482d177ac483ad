-- With a lead time of two days, only the previous day's order can still be open.
-- uses: days_of_supply_location, warehouse_names, catalog_daily_filled
WITH RECURSIVE shelf_days AS MATERIALIZED (
    SELECT *, greatest(sku_sales_quantity, 0) AS demand,
           row_number() OVER (PARTITION BY inventory_location, variant_id ORDER BY date) - 1 AS step
    FROM (FROM days_of_supply_location ANTI JOIN warehouse_names USING (inventory_location))
    LEFT JOIN catalog_daily_filled USING (date, variant_id, msa)
), played (policy, inventory_location, variant_id, step, date, demand, lost, stock, open, ordered) AS (
    SELECT unnest(['units', 'bins']), inventory_location, variant_id, step, date, 0::BIGINT, 0::BIGINT,
           greatest(inventory_quantity, 0), 0::BIGINT, 0::BIGINT
    FROM shelf_days
    WHERE step = 0
    UNION ALL
    SELECT policy, inventory_location, variant_id, step, date, demand, greatest(-balance, 0),
           greatest(balance, 0), waiting, greatest(if(policy = 'units', in_units, in_bins), 0)
    FROM (
        SELECT today.*, policy, if(today.date = last.date + 1, last.ordered, 0) AS waiting,
               last.stock + last.open + last.ordered - waiting - today.demand AS balance,
               greatest(balance, 0) + waiting AS expected,
               qty_of_bins::BIGINT * qty_per_bin - expected AS in_units,
               floor(qty_of_bins - trunc(10 * expected / nullif(qty_per_bin, 0)) / 10)::BIGINT * qty_per_bin
                   AS in_bins
        FROM played AS last
        JOIN shelf_days AS today ON today.inventory_location = last.inventory_location
            AND today.variant_id = last.variant_id AND today.step = last.step + 1
    )
)
SELECT policy, inventory_location, variant_id, max(step) AS days, sum(demand)::BIGINT AS demand_units,
       sum(lost)::BIGINT AS lost_units, count(*) FILTER (ordered > 0) AS refills,
       sum(ordered)::BIGINT AS ordered_units, avg(stock) FILTER (step > 0) AS mean_stock
FROM played
GROUP BY 1, 2, 3
