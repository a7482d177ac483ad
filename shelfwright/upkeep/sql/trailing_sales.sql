-- uses: orders_distinct, lines_distinct
SELECT local_order_date + days_later::INTEGER AS date, schema_src, variant_id, count(*) AS line_count,
       coalesce(sum(quantity), 0)::BIGINT AS last_7_days_units
FROM (SELECT *, unnest(range(1, 8)) AS days_later FROM orders_distinct JOIN lines_distinct USING (order_id))
GROUP BY ALL
