-- uses: daily_sku_sales
WITH ranked AS (
    SELECT *,
           (row_number() OVER (
               PARTITION BY week_start, schema_src ORDER BY units_sold DESC, variant_id
           ))::INTEGER AS sales_rank
    FROM (
        SELECT date_trunc('week', local_order_date)::DATE AS week_start, schema_src, variant_id,
               sum(sku_sales_quantity)::BIGINT AS units_sold
        FROM daily_sku_sales
        GROUP BY ALL
    )
    WHERE variant_id IS NOT NULL AND units_sold > 0
)
SELECT this.week_start, this.schema_src, this.sales_rank, this.variant_id, this.units_sold,
       earlier.sales_rank AS previous_rank
FROM ranked AS this
LEFT JOIN ranked AS earlier
    ON earlier.week_start = this.week_start - 7
   AND earlier.schema_src = this.schema_src AND earlier.variant_id = this.variant_id
WHERE this.sales_rank <= 10
