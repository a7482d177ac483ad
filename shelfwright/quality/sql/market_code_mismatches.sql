-- uses: daily_inventory
SELECT date, schema_src, msa AS location_msa, market AS shop_msa,
       count(DISTINCT stock.location_id) AS location_count, count(*) AS stock_rows,
       sum(inventory_quantity)::BIGINT AS inventory_quantity
FROM daily_inventory AS stock
LEFT JOIN report_rules ON rule_kind = 'shop_market' AND match_text = schema_src
WHERE msa IS NULL OR market IS NULL OR msa != market
GROUP BY ALL
