-- uses: order_line_facts
WITH RECURSIVE bought AS (
    SELECT DISTINCT order_id, variant_id FROM order_line_facts WHERE NOT cancelled AND variant_id IS NOT NULL
), subsets (order_id, members) AS (
    SELECT order_id, [variant_id] FROM bought
    UNION ALL
    SELECT order_id, list_append(members, variant_id)
    FROM subsets JOIN bought USING (order_id)
    WHERE variant_id > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, variant_id) >= 10
)
SELECT array_to_string(members, ',') AS variant_ids, len(members)::INTEGER AS set_size,
       count(*) AS order_count
FROM subsets
WHERE len(members) > 1
GROUP BY members
