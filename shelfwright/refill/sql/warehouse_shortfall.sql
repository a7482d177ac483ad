-- uses: store_needs
SELECT date, msa, variant_id, count(*) AS stores_in_need, sum(need)::BIGINT AS store_need, supply,
       store_need - supply AS shortfall, supply = 0 AS withheld
FROM store_needs
WHERE need > 0
GROUP BY date, msa, variant_id, supply
HAVING sum(need) > supply
