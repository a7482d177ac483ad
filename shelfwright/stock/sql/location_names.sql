SELECT id AS location_id, name AS inventory_location
FROM locations
WHERE name IS NOT NULL
  AND name NOT IN (SELECT match_text FROM report_rules WHERE rule_kind = 'excluded_location')
GROUP BY ALL
