-- uses: daily_sku_sales
WITH shares AS (
    SELECT *,
           sum(units_sold) OVER (PARTITION BY schema_src ORDER BY units_sold DESC, variant_id) AS cumulative,
           sum(units_sold) OVER (PARTITION BY schema_src) AS shop_units
    FROM (
        SELECT schema_src, variant_id, sum(sku_sales_quantity)::BIGINT AS units_sold
        FROM daily_sku_sales
        GROUP BY ALL
    )
    WHERE variant_id IS NOT NULL AND units_sold > 0
)
SELECT schema_src, variant_id, units_sold, cumulative / shop_units AS cumulative_share,
       CASE WHEN 5 * (cumulative - units_sold) < 4 * shop_units THEN 'A'
            WHEN 20 * (cumulative - units_sold) < 19 * shop_units THEN 'B'
            ELSE 'C'
       END AS abc_class
FROM shares
