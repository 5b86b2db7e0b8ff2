WITH receipts AS (
    SELECT material, dc, date_trunc('week', due_date)::DATE AS inbound_week, sum(qty_eaches) AS due
    FROM (SELECT DISTINCT * FROM stock_lots)
    WHERE stock_type = 'RECEIPT'
    GROUP BY ALL
)
SELECT material, dc, inbound_week,
       if(coalesce(due, 0) = 0, 0, round_even(round_even(due * damping, 0) / pack, 0)) AS inbound_qty_cases
FROM (SELECT *, DATE '2026-09-28' + 7 * unnest(range(1, 15))::INT AS inbound_week FROM {{damped_stock_points}})
LEFT JOIN receipts USING (material, dc, inbound_week)
