SELECT cut_rsn_prim_desc, sum(cut_qty) AS total_cut_cases, count(*) AS lines
FROM historical
WHERE cut_qty > 0 AND strftime(fst_plan_gi_dt, '%Y-%m') = '2026-08'
GROUP BY cut_rsn_prim_desc
