SELECT match_text AS inventory_location FROM report_rules WHERE rule_kind = 'warehouse'
