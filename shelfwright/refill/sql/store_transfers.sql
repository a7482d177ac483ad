-- uses: store_needs
WITH queued AS (
    SELECT *,
           sum(abs(need)) OVER (
               PARTITION BY date, msa, variant_id, sign(need) ORDER BY abs(need) DESC, inventory_location
           ) AS last_unit,
           last_unit - abs(need) AS units_ahead
    FROM store_needs
    WHERE supply = 0
)
SELECT date, msa, variant_id, donor.inventory_location AS from_location,
       receiver.inventory_location AS to_location,
       (least(donor.last_unit, receiver.last_unit)
           - greatest(donor.units_ahead, receiver.units_ahead))::BIGINT AS units
FROM queued AS donor
JOIN queued AS receiver USING (date, msa, variant_id)
WHERE donor.need < 0 AND receiver.need > 0 AND units > 0
