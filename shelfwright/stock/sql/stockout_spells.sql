-- uses: daily_inventory
WITH known AS (
    SELECT * FROM daily_inventory WHERE inventory_location IS NOT NULL AND variant_id IS NOT NULL
), spells AS (
    SELECT inventory_location, variant_id, min(date) AS start_date, max(date) AS end_date,
           count(*)::INTEGER AS days
    FROM (
        SELECT *,
               date - (row_number() OVER (PARTITION BY inventory_location, variant_id ORDER BY date))::INTEGER
                   AS island
        FROM known
        WHERE inventory_quantity <= 0
    )
    GROUP BY inventory_location, variant_id, island
)
SELECT *,
       NOT EXISTS (
           FROM known
           WHERE known.inventory_location = spells.inventory_location
             AND known.variant_id = spells.variant_id AND known.date > spells.end_date
       ) AS ongoing
FROM spells
