-- uses: published_rows
SELECT table_name, date, count(*) AS row_count, count(DISTINCT variant_id) AS variant_count,
       sum(inventory_quantity)::BIGINT AS inventory_quantity, sum(measure)::BIGINT AS measure_total
FROM published_rows
GROUP BY ALL
