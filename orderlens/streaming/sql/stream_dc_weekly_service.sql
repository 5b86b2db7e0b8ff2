SELECT plnt_cd, date_trunc('week', fst_plan_gi_dt)::DATE AS week,
       count(*) AS lines,
       round(1000 * sum(delv_qty) / nullif(sum(ordr_qty), 0)) / 10 AS unit_fill_rate_pct,
       round(1000 * count(*) FILTER (fst_actl_ship_dt <= cust_req_delv_dt) / nullif(count(fst_actl_ship_dt), 0)) / 10
       AS on_time_rate_pct
FROM historical
WHERE cancelled_fl = 'NO' AND ordr_type_desc = 'Standard' AND fst_plan_gi_dt IS NOT NULL
GROUP BY ALL
