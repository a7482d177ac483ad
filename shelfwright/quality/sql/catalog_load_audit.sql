SELECT *,
       load_date = max(load_date) OVER (PARTITION BY load_date::DATE) AS chosen,
       lag(listings) OVER (ORDER BY load_date) AS previous_listings,
       listings = 0 OR coalesce(listings < previous_listings / 2, false) AS suspect
FROM (
    SELECT load_date, count(*) AS row_count,
           count(*) FILTER (variant_id != 1 AND msa IS NOT NULL) AS usable_rows,
           count(DISTINCT (variant_id, msa)) FILTER (variant_id != 1 AND msa IS NOT NULL) AS listings
    FROM catalog_loads
    GROUP BY load_date
)
