SELECT date_trunc('month', fst_plan_gi_dt)::DATE AS month,
       round(1000 * count(*) FILTER (fst_actl_ship_dt <= cust_req_delv_dt) / nullif(count(fst_actl_ship_dt), 0)) / 10
       AS on_time_rate_pct
FROM historical
WHERE fst_plan_gi_dt >= DATE '2026-08-01'
GROUP BY ALL
