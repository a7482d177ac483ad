-- Every needed unit queues up by its turn and its store's name, and the first in the queue are served.
-- uses: store_needs
SELECT date, msa, variant_id, inventory_location, need, count(*) FILTER (place <= supply) AS allocated
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY date, msa, variant_id ORDER BY turn, inventory_location) AS place
    FROM (SELECT *, unnest(range(need)) AS turn FROM store_needs WHERE need > 0)
)
GROUP BY ALL
