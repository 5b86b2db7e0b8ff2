SELECT DISTINCT material, material_desc, risk_tier, backorder_risk_score, single_source_flag, days_of_supply
FROM vulnerability
WHERE week_start_date = (SELECT max(week_start_date) FROM vulnerability)
ORDER BY backorder_risk_score DESC NULLS LAST, material
LIMIT 15
