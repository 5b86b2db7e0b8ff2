SELECT date_trunc('month', fst_plan_gi_dt)::DATE AS month, depth,
       if(depth >= 1, h.regn_globl_bu_desc, NULL) AS regn_globl_bu_desc,
       if(depth >= 2, h.regn_fran_desc, NULL) AS regn_fran_desc,
       if(depth >= 3, h.regn_cat_desc, NULL) AS regn_cat_desc,
       if(depth >= 4, h.regn_brnd_desc, NULL) AS regn_brnd_desc,
       count(*) AS lines,
       round(1000 * sum(delv_qty) / nullif(sum(ordr_qty), 0)) / 10 AS unit_fill_rate_pct
FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS depth FROM historical) h
WHERE cancelled_fl = 'NO' AND ordr_type_desc = 'Standard' AND fst_plan_gi_dt IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6
