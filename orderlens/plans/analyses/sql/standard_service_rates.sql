SELECT plnt_cd, date_trunc('month', fst_plan_gi_dt)::DATE AS month,
       count(*) AS lines,
       round(1000 * sum(delv_qty) FILTER (cancelled_fl = 'NO')
             / nullif(sum(ordr_qty) FILTER (cancelled_fl = 'NO'), 0)) / 10 AS unit_fill_rate_pct,
       round(1000 * count(*) FILTER (cut_qty > 0) / count(*)) / 10 AS cut_rate_pct,
       round(1000 * count(rjctn_rsn_prim_cd) / count(*)) / 10 AS rejection_rate_pct,
       round(1000 * count(*) FILTER (fst_actl_ship_dt <= cust_req_delv_dt)
             / nullif(count(fst_actl_ship_dt), 0)) / 10 AS on_time_rate_pct
FROM historical
WHERE ordr_type_desc = 'Standard'
GROUP BY ALL
