-- uses: coded_listings
SELECT DISTINCT
       timezone('America/New_York', timezone('UTC', load_date)) AS load_timestamp,
       load_date::DATE AS date, variant_id, product_name,
       nullif(macro_category, '0') AS macro_category, nullif(micro_category, '0') AS micro_category,
       target_selection, qty_per_bin, qty_of_bins, msa
FROM coded_listings
SEMI JOIN (SELECT max(load_date) OVER (PARTITION BY load_date::DATE) AS load_date FROM catalog_loads)
    USING (load_date)
