-- uses: replenishment_report
SELECT date, schema_src,
       CASE WHEN inventory_location IS NULL THEN 'unnamed_location'
            WHEN variant_id IS NULL THEN 'unknown_variant'
            WHEN date NOT IN (SELECT date FROM product_snapshot) THEN 'no_catalog_day'
            WHEN listed IS NULL THEN 'not_listed'
            WHEN reported IS NULL THEN 'no_warehouse_stock'
            ELSE 'reported'
       END AS outcome,
       count(*) AS stock_rows, sum(inventory_quantity)::BIGINT AS inventory_quantity
FROM daily_inventory
LEFT JOIN (SELECT DISTINCT date, variant_id, msa, true AS listed FROM product_snapshot)
    USING (date, variant_id, msa)
LEFT JOIN (SELECT DISTINCT date, variant_id, msa, true AS reported FROM replenishment_report)
    USING (date, variant_id, msa)
GROUP BY 1, 2, 3
