WITH queue AS (
    SELECT line_id, material, shpt, gi_date,
           sum(order_quantity) OVER (PARTITION BY material, shpt ORDER BY gi_date NULLS LAST, line_id) AS queued_eaches
    FROM shipments
    WHERE material IS NOT NULL AND shpt IS NOT NULL AND order_quantity > 0
),
arrivals AS (
    SELECT material, dc, DATE '2026-09-28' AS arrives, greatest(atp_eaches, 0) AS eaches
    FROM atp_snapshot
    UNION ALL
    SELECT material, dc, inbound_week, greatest(inbound_qty_cases, 0) * greatest(case_pack_size, 0)
    FROM inbound_schedule
    LEFT JOIN dim_product USING (material)
    WHERE inbound_week > DATE '2026-09-28'
),
supply AS (SELECT *, sum(eaches) OVER (PARTITION BY material, dc ORDER BY arrives) AS total FROM arrivals)
SELECT q.line_id, q.material, q.shpt, q.queued_eaches, min(s.arrives) AS covered_on,
       coalesce(min(s.arrives) <= q.gi_date, false) AS covered_in_time
FROM queue q
LEFT JOIN supply s ON s.material = q.material AND s.dc = q.shpt AND s.total >= q.queued_eaches
GROUP BY q.line_id, q.material, q.shpt, q.queued_eaches, q.gi_date
