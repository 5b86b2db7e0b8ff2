SELECT key_cust_nm, round(1000 * sum(confirmed_qty) / nullif(sum(order_quantity), 0)) / 10 AS unit_fill_rate_pct
FROM shipments
GROUP BY key_cust_nm
