SELECT date_trunc('month', h.fst_plan_gi_dt)::DATE AS month, h.plnt_cd, h.cut_rsn_prim_desc, l.parent_on_allocation,
       v.status AS risk_status,
       count(*) AS lines, sum(h.cut_qty) AS cut_cases, count(DISTINCT h.material) AS materials
FROM historical h
JOIN {{link_allocation_weeks}} l ON l.line_id = h.line_id
LEFT JOIN (SELECT DISTINCT * FROM vulnerability WHERE horizon_offset = 0) v
       ON v.material = h.material AND v.week_start_date = l.plan_week
WHERE h.cancelled_fl = 'NO' AND h.ordr_type_desc = 'Standard' AND h.cut_qty > 0 AND h.fst_plan_gi_dt IS NOT NULL
GROUP BY ALL
