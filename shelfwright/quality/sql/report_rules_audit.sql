-- uses: placed_orders, order_location_override
WITH sites AS (
    SELECT name AS source_text, count(*) AS source_rows
    FROM inventory_levels JOIN (SELECT DISTINCT id, name FROM locations) ON id = location_id
    WHERE name IS NOT NULL
    GROUP BY ALL
), texts AS (
    SELECT rule_kind, sites.*
    FROM (SELECT DISTINCT rule_kind FROM report_rules), sites
    WHERE rule_kind NOT IN ('shop_market', 'customer_location')
    UNION ALL
    SELECT 'shop_market', schema_src, count(*) FROM inventory_levels GROUP BY schema_src
    UNION ALL
    SELECT 'customer_location', customer_name, count(*) FROM placed_orders GROUP BY customer_name
), listed AS (
    SELECT rule_kind, match_text AS source_text FROM report_rules
)
SELECT 'unused_rule' AS finding, rule_kind, source_text AS match_text, NULL::VARCHAR AS source_text,
       0::BIGINT AS source_rows
FROM listed ANTI JOIN texts USING (rule_kind, source_text)
UNION ALL
SELECT 'near_miss', rule_kind, match_text, source_text, source_rows
FROM (FROM texts ANTI JOIN listed USING (rule_kind, source_text)) JOIN report_rules USING (rule_kind)
WHERE replace(lower(source_text), ' ', '') = replace(lower(match_text), ' ', '')
UNION ALL
SELECT 'never_sells', NULL, NULL, source_text, source_rows
FROM sites
ANTI JOIN (FROM listed WHERE rule_kind IN ('warehouse', 'excluded_location')) USING (source_text)
ANTI JOIN (FROM locations JOIN order_location_override ON id = sales_location_id) ON name = source_text
