SELECT plnt_cd, plnt_nm, date_trunc('month', fst_plan_gi_dt)::DATE AS month, cut_rsn_prim_desc,
       count(*) AS lines,
       sum(cut_qty) AS total_cut_qty,
       round(1000 * sum(delv_qty) / nullif(sum(ordr_qty), 0)) / 10 AS unit_fill_rate_pct
FROM historical
WHERE cancelled_fl = 'NO' AND ordr_type_desc = 'Standard'
GROUP BY ALL
HAVING count(*) >= 5
ORDER BY unit_fill_rate_pct NULLS LAST, plnt_cd NULLS LAST, plnt_nm NULLS LAST, month NULLS LAST,
         cut_rsn_prim_desc NULLS LAST
LIMIT 20
