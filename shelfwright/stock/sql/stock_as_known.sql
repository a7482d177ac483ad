-- uses: stamped_updates, reference_calendar
WITH best AS (
    SELECT date, inventory_item_id, location_id,
           max({'time': utc_time, 'units': available}) FILTER (synced_at <= date + TIME '04:30:00') AS known,
           max({'time': utc_time, 'units': available}) AS final
    FROM stamped_updates JOIN reference_calendar ON utc_time <= date + TIME '04:30:00'
    WHERE available IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT date, inventory_item_id, location_id, known.time AS known_at, known.units AS known_quantity,
       final.time AS final_at, final.units AS final_quantity,
       coalesce(known_quantity > 0 AND final_quantity <= 0, false) AS hidden_stockout
FROM best
