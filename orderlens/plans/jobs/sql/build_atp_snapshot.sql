WITH available AS (
    SELECT material, dc, sum(qty_eaches) AS eaches
    FROM (SELECT DISTINCT * FROM stock_lots)
    WHERE stock_type = 'ATP'
    GROUP BY material, dc
)
SELECT DATE '2026-09-28' AS as_of_date, material, dc,
       round_even(coalesce(eaches, 0) * damping, 0) AS atp_eaches,
       round_even(10000 * atp_eaches / pack, 0) / 10000 AS atp_cases
FROM {{damped_stock_points}}
LEFT JOIN available USING (material, dc)
