SELECT key_cust_nm,
       round(1000 * sum(round(delv_val * 100)) / nullif(sum(round(ordr_val * 100)), 0)) / 10 AS dollar_fill_rate_pct
FROM historical
WHERE cancelled_fl = 'NO' AND ordr_type_desc = 'Standard' AND fst_plan_gi_dt >= DATE '2026-06-28'
GROUP BY key_cust_nm
