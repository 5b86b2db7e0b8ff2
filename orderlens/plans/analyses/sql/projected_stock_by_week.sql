WITH RECURSIVE receipts AS (
    SELECT material, dc, date_trunc('week', inbound_week)::DATE AS week, sum(inbound_qty_cases) AS cases
    FROM inbound_schedule
    WHERE inbound_qty_cases > 0
    GROUP BY ALL
),
demand AS (
    SELECT material, shpt AS dc, greatest(date_trunc('week', gi_date)::DATE, DATE '2026-09-28') AS week,
           sum(order_quantity) AS eaches
    FROM shipments
    WHERE order_quantity > 0 AND gi_date IS NOT NULL
    GROUP BY ALL
),
rolled AS (
    SELECT material, dc, case_pack_size AS pack, DATE '2026-09-21' AS week, 0::DOUBLE AS inbound_eaches,
           0::DOUBLE AS demand_eaches, coalesce(atp_eaches, 0) AS balance
    FROM atp_snapshot
    JOIN dim_product USING (material)
    WHERE case_pack_size > 0
    UNION ALL
    SELECT s.material, s.dc, s.pack, s.week + 7, coalesce(r.cases, 0) * s.pack, coalesce(d.eaches, 0),
           greatest(s.balance, 0) + coalesce(r.cases, 0) * s.pack - coalesce(d.eaches, 0)
    FROM rolled s
    LEFT JOIN receipts r ON r.material = s.material AND r.dc = s.dc AND r.week = s.week + 7
    LEFT JOIN demand d ON d.material = s.material AND d.dc = s.dc AND d.week = s.week + 7
    WHERE s.week < DATE '2026-09-28' + 7 * 14
)
SELECT material, dc, week, inbound_eaches, demand_eaches,
       greatest(balance, 0) AS closing_eaches, greatest(0 - balance, 0) AS short_eaches
FROM rolled
WHERE week >= DATE '2026-09-28'
