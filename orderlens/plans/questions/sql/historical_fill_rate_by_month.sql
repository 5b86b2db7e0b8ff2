SELECT date_trunc('month', fst_plan_gi_dt)::DATE AS month,
       round(1000 * sum(delv_qty) / nullif(sum(ordr_qty), 0)) / 10 AS unit_fill_rate_pct
FROM historical
WHERE cancelled_fl = 'NO' AND ordr_type_desc = 'Standard'
GROUP BY ALL
