-- The exact counts that approx_active_assortment estimates.
-- uses: order_lines_net
WITH sold AS (FROM order_lines_net WHERE variant_id IS NOT NULL)
SELECT days.local_order_date, schema_src, count(*) AS line_rows,
       count(DISTINCT variant_id) AS variant_count, count(DISTINCT order_id) AS order_count
FROM (SELECT DISTINCT local_order_date, schema_src FROM sold) AS days
JOIN sold USING (schema_src)
WHERE days.local_order_date - sold.local_order_date BETWEEN 0 AND 6
GROUP BY ALL
