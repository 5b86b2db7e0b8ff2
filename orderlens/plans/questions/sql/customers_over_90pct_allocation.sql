SELECT DISTINCT parent_code, parent_desc, customer_group, calendar_dt, period, pct_consumed
FROM allocation
WHERE pct_consumed > 90
