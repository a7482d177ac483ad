WITH RECURSIVE links AS (
    SELECT one.id AS a, other.id AS b
    FROM product_variants AS one JOIN product_variants AS other USING (inventory_item_id)
    UNION
    SELECT one.id, other.id
    FROM product_variants AS one
    JOIN product_variants AS other ON lower(trim(one.sku, ' ')) = lower(trim(other.sku, ' '))
    WHERE trim(one.sku, ' ') != ''
), reached (variant_id, member) AS (
    SELECT id, id FROM product_variants
    UNION
    SELECT variant_id, b FROM reached JOIN links ON a = member
)
SELECT variant_id, min(member) AS group_id, count(DISTINCT member) AS group_size FROM reached GROUP BY ALL
