-- uses: score_card
SELECT grouping(msa, day_of_week, target_selection)::INTEGER AS rolled_up, msa, day_of_week, target_selection,
       count(*) AS row_count, count(*) FILTER (inventory_quantity <= 0) AS out_of_stock_rows,
       sum(sku_sales_quantity)::BIGINT AS units_sold, count(DISTINCT variant_id) AS variant_count
FROM score_card
GROUP BY CUBE (msa, day_of_week, target_selection)
HAVING count(*) > 0
