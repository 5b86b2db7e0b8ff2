SELECT customer_group, round(1000 * sum(ordered_qty) / nullif(sum(allocated_qty), 0)) / 10 AS pct_consumed
FROM (SELECT DISTINCT * FROM allocation)
WHERE strftime(calendar_dt, '%Y-%m') = '2026-09'
GROUP BY customer_group
