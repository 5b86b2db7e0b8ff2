WITH ratings AS (SELECT DISTINCT * FROM risk_signals),
grid AS (
    SELECT material, DATE '2026-09-28' + 7 * step::INT AS week_start_date,
           DATE '2026-09-28' + 7 * least(step, 0)::INT AS report_week, greatest(step, 0) AS horizon_offset
    FROM (SELECT material, unnest(range(-103, 14)) AS step FROM dim_product)
),
rated AS (
    SELECT g.*,
           CASE WHEN g.horizon_offset = 0 THEN coalesce(r.assessed_risk, 0.15)
                ELSE least(greatest(coalesce(
                    r.assessed_risk,
                    (SELECT avg(assessed_risk) FROM ratings WHERE week_start_date = DATE '2026-09-28'),
                    0.15
                ), 0), 1) END AS risk_index
    FROM grid g
    LEFT JOIN ratings r ON r.material = g.material AND r.week_start_date = g.report_week
)
SELECT *,
       CASE WHEN risk_index <= -0.01 OR risk_index > 1.01 THEN NULL WHEN risk_index > 0.75 THEN 'Critical'
            WHEN risk_index > 0.5 THEN 'High' WHEN risk_index > 0.25 THEN 'Medium' ELSE 'Low' END AS risk_tier,
       CASE WHEN risk_index <= -0.01 OR risk_index > 1.01 THEN NULL WHEN risk_index > 0.85 THEN 'Red-Black'
            WHEN risk_index > 0.65 THEN 'Red' WHEN risk_index > 0.4 THEN 'Yellow' ELSE 'Green' END AS status,
       strftime(week_start_date, '%G%V') AS calweek
FROM rated
