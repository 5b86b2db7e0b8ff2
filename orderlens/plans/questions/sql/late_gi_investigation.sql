SELECT plnt_cd, plnt_nm, date_trunc('week', fst_plan_gi_dt)::DATE AS week,
       count(*) AS lines,
       round(1000 * count(*) FILTER (fst_actl_ship_dt <= cust_req_delv_dt) / nullif(count(fst_actl_ship_dt), 0)) / 10
       AS on_time_rate_pct
FROM historical
WHERE fst_plan_gi_dt >= DATE '2026-07-30'
GROUP BY ALL
HAVING count(*) >= 5
ORDER BY on_time_rate_pct NULLS LAST, plnt_cd NULLS LAST, plnt_nm NULLS LAST, week
LIMIT 20
