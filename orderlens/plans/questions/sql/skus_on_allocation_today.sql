SELECT DISTINCT parent_code, parent_desc, sc_brand, kc_desc, calendar_dt, period, customer_group
FROM allocation
WHERE alloc_status = 'On Allocation' AND calendar_dt = (SELECT max(calendar_dt) FROM allocation)
