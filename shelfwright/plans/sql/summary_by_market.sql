-- uses: published_rows
SELECT table_name, msa, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date,
       sum(inventory_quantity)::BIGINT AS inventory_quantity
FROM published_rows
GROUP BY ALL
