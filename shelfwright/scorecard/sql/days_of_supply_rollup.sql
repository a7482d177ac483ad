-- uses: days_of_supply_market, catalog_daily_filled
WITH labelled AS (
    SELECT date, variant_id, coalesce(msa, 'unknown') AS msa,
           coalesce(macro_category, 'unknown') AS macro_category,
           coalesce(micro_category, 'unknown') AS micro_category,
           greatest(inventory_quantity, 0) AS stock, coalesce(last_7_days_sku_sales, 0) AS sold
    FROM days_of_supply_market
    LEFT JOIN catalog_daily_filled USING (date, variant_id, msa)
)
SELECT date,
       CASE grouping(msa, macro_category, micro_category)
           WHEN 0 THEN 'micro' WHEN 1 THEN 'macro' WHEN 3 THEN 'market' ELSE 'total'
       END AS level,
       msa, macro_category, micro_category, count(DISTINCT variant_id) AS variant_count,
       sum(stock)::BIGINT AS inventory_quantity, sum(sold)::BIGINT AS last_7_days_sku_sales,
       CASE WHEN sum(sold) > 0 THEN 7 * sum(stock) / sum(sold) END AS days_of_supply
FROM labelled
GROUP BY date, ROLLUP (msa, macro_category, micro_category)
