SELECT round(1000 * coalesce(sum(cut_qty) FILTER (cut_rsn_prim_desc = 'Allocation'), 0) / sum(cut_qty)) / 10
       AS pct_cuts_from_allocation
FROM historical
WHERE cut_qty > 0 AND fst_plan_gi_dt >= DATE '2026-06-28'
