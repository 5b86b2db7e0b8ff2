SELECT round(1000 * count(*) FILTER (fst_actl_ship_dt <= cust_req_delv_dt) / nullif(count(fst_actl_ship_dt), 0)) / 10
       AS on_time_rate_pct
FROM historical
WHERE strftime(fst_plan_gi_dt, '%Y-%m') = '2026-08'
