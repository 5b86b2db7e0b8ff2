SELECT plnt_cd, plnt_nm, round(1000 * sum(delv_qty) / nullif(sum(ordr_qty), 0)) / 10 AS unit_fill_rate_pct
FROM historical
WHERE cancelled_fl = 'NO' AND ordr_type_desc = 'Standard' AND strftime(fst_plan_gi_dt, '%Y-%m') = '2026-08'
GROUP BY plnt_cd, plnt_nm
