SELECT cust_seg_cd, plnt_cd,
       count(*) AS order_lines,
       round(10 * sum(fst_actl_ship_dt - fst_plan_gi_dt) / count(fst_plan_gi_dt)) / 10 AS avg_days_actual_vs_planned,
       round(1000 * count(*) FILTER (late_fl_mad_ind = 'YES') / count(*)) / 10 AS pct_late
FROM historical
WHERE fst_actl_ship_dt IS NOT NULL
GROUP BY cust_seg_cd, plnt_cd
