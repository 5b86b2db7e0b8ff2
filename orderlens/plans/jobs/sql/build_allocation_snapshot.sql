WITH days AS (
    SELECT parent_code, DATE '2026-07-01' + unnest(range(90))::INT AS calendar_dt
    FROM (SELECT DISTINCT material_parent_cd AS parent_code FROM dim_product WHERE material_parent_cd IS NOT NULL)
),
grid AS (
    SELECT *,
           unnest((SELECT list(DISTINCT cust_seg_cd) FROM dim_customer WHERE cust_seg_cd IS NOT NULL)) AS customer_group
    FROM (SELECT *, unnest(['AM', 'PM']) AS period FROM days)
),
rationed AS (
    SELECT DISTINCT parent_code, calendar_dt, period, alloc_status FROM allocation WHERE alloc_status = 'On Allocation'
),
demand AS (
    SELECT g.*, s.alloc_status, coalesce(r.parent_risk, 0.1) AS parent_risk, coalesce(a.ordered_qty, 0) AS ordered_qty
    FROM grid g
    LEFT JOIN rationed s USING (parent_code, calendar_dt, period)
    LEFT JOIN (SELECT DISTINCT * FROM allocation) a USING (parent_code, calendar_dt, period, customer_group)
    LEFT JOIN {{family_risk_by_week}} r
           ON r.material_parent_cd = g.parent_code AND r.week_start_date = date_trunc('week', g.calendar_dt)
)
SELECT *,
       greatest(round_even(ordered_qty * least(greatest(2.2 - 1.8 * parent_risk, 0.4), 2.2), 0), 1) AS allocated_qty,
       greatest(allocated_qty - ordered_qty, 0) AS remaining_qty,
       least(greatest(round_even(1000 * ordered_qty / allocated_qty, 0) / 10, 0), 250) AS pct_consumed
FROM demand
