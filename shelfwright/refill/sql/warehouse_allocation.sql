-- uses: store_needs
SELECT date, msa, variant_id, inventory_location, (row_number() OVER queue)::INTEGER AS priority, need,
       (least(sum(need) OVER queue, supply) - least(sum(need) OVER queue - need, supply))::BIGINT
           AS allocated,
       need - allocated AS unmet
FROM store_needs
WHERE need > 0
WINDOW queue AS (PARTITION BY date, msa, variant_id ORDER BY inventory_quantity, inventory_location)
