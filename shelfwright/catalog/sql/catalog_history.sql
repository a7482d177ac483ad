-- uses: catalog_daily_filled
WITH islands AS (
    SELECT variant_id, msa, date, macro_category, micro_category, lower(target_selection) AS tier,
           qty_per_bin, qty_of_bins,
           date - (row_number() OVER (
               PARTITION BY variant_id, msa, macro_category, micro_category, lower(target_selection),
                            qty_per_bin, qty_of_bins
               ORDER BY date
           ))::INTEGER AS island
    FROM catalog_daily_filled
), runs AS (
    SELECT * EXCLUDE (date), min(date) AS valid_from, max(date) AS valid_to FROM islands GROUP BY ALL
)
SELECT variant_id, msa,
       (row_number() OVER (PARTITION BY variant_id, msa ORDER BY valid_from))::INTEGER AS version,
       valid_from, valid_to, valid_to = (SELECT max(date) FROM reference_calendar) AS is_current,
       macro_category, micro_category, tier AS target_selection, qty_per_bin, qty_of_bins
FROM runs
