-- uses: daily_market_stock_sales, catalog_daily_filled
WITH weeks AS (
    SELECT date_trunc('week', date)::DATE AS week_start, schema_src,
           coalesce(listed.macro_category, 'unknown') AS macro_category,
           count(DISTINCT date) AS days, sum(sku_sales_quantity)::BIGINT AS units_sold,
           sum(greatest(inventory_quantity, 0)) / count(DISTINCT date) AS average_stock,
           units_sold / nullif(average_stock, 0) AS turnover,
           avg((inventory_quantity > 0)::INTEGER) AS in_stock_rate
    FROM daily_market_stock_sales
    LEFT JOIN catalog_daily_filled AS listed USING (date, variant_id, msa)
    WHERE variant_id IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT this.*, this.units_sold - earlier.units_sold AS units_change
FROM weeks AS this
LEFT JOIN weeks AS earlier
    ON earlier.week_start = this.week_start - 7
   AND earlier.schema_src = this.schema_src AND earlier.macro_category = this.macro_category
