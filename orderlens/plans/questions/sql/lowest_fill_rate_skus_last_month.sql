SELECT material, matl_desc, round(1000 * sum(delv_qty) / sum(ordr_qty)) / 10 AS unit_fill_rate_pct
FROM historical
WHERE cancelled_fl = 'NO' AND ordr_type_desc = 'Standard' AND strftime(fst_plan_gi_dt, '%Y-%m') = '2026-08'
GROUP BY material, matl_desc
HAVING sum(ordr_qty) > 0
ORDER BY unit_fill_rate_pct NULLS LAST, material NULLS LAST, matl_desc NULLS LAST
LIMIT 10
