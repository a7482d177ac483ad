-- The catalog rows that name a real variant, once for each market that their label stands for.
SELECT catalog_loads.* REPLACE (coalesce(code, msa) AS msa)
FROM catalog_loads
-- The catalog's market labels that are not codes, and the codes they stand for.
LEFT JOIN (
    VALUES ('Miami', 'MIA'), ('New York', 'NYC'), ('Los Angeles', 'LAX'), ('San Francisco', 'SFO'),
           ('Dallas', 'DAL'), ('Portland', 'POR'), ('BAL/WAS', 'BAL'), ('BAL/WAS', 'WAS')
) AS codes (label, code) ON label = msa
WHERE variant_id != 1 AND msa IS NOT NULL
