SELECT key_cust_nm,
       round(1000 * sum(round(gts_confirmed * 100)) / nullif(sum(round(gts_order * 100)), 0)) / 10
       AS dollar_fill_rate_pct
FROM shipments
GROUP BY key_cust_nm
