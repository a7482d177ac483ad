SELECT _sdc_source_key_id AS product_id, id AS variant_id, inventory_item_id, sku AS sku_id
FROM product_variants
GROUP BY ALL
