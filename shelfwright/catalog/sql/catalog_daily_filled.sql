-- uses: product_snapshot, reference_calendar
WITH days AS (
    SELECT date, (SELECT max(taken.date) FROM product_snapshot AS taken WHERE taken.date <= calendar.date)
               AS snapshot_date
    FROM reference_calendar AS calendar
)
SELECT days.date, variant_id, msa, snapshot_date, count(*) OVER listing AS versions,
       product_name, macro_category, micro_category, target_selection, qty_per_bin, qty_of_bins
FROM days
JOIN product_snapshot ON product_snapshot.date = snapshot_date
WINDOW listing AS (PARTITION BY days.date, variant_id, msa)
QUALIFY row_number() OVER (
    listing ORDER BY qty_of_bins DESC NULLS LAST, qty_per_bin DESC NULLS LAST, product_name DESC NULLS LAST,
    macro_category DESC NULLS LAST, micro_category DESC NULLS LAST, target_selection DESC NULLS LAST
) = 1
