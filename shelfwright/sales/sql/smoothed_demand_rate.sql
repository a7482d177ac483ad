-- uses: daily_location_sku_sales
WITH sale_days AS (
    SELECT *,
           local_order_date - lag(local_order_date, 1, DATE '2020-09-08') OVER (
               PARTITION BY sales_location_id, variant_id ORDER BY local_order_date
           ) AS gap
    FROM daily_location_sku_sales
    WHERE sales_location_id IS NOT NULL AND variant_id IS NOT NULL AND sku_sales_quantity > 0
), smoothed AS (
    SELECT sales_location_id, variant_id, count(*) AS sale_days, max(local_order_date) AS last_sale_date,
           list_reduce(
               list(sku_sales_quantity::DOUBLE ORDER BY local_order_date), lambda s, x: 0.9 * s + 0.1 * x
           ) AS demand_size,
           list_reduce(list(gap::DOUBLE ORDER BY local_order_date), lambda s, x: 0.9 * s + 0.1 * x)
               AS demand_interval
    FROM sale_days
    GROUP BY sales_location_id, variant_id
)
SELECT *, demand_size / demand_interval AS daily_rate FROM smoothed
