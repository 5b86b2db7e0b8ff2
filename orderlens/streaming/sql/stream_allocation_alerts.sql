SELECT *, round(1000 * ordered_qty / allocated_qty) / 10 AS pct_consumed
FROM (
    SELECT parent_code, customer_group, date_trunc('month', calendar_dt)::DATE AS month, count(*) AS runs,
           coalesce(sum(ordered_qty), 0) AS ordered_qty, coalesce(sum(allocated_qty), 0) AS allocated_qty
    FROM (SELECT DISTINCT * FROM allocation)
    GROUP BY 1, 2, 3
)
WHERE allocated_qty > 0 AND 10 * ordered_qty > 9 * allocated_qty
