WITH RECURSIVE series AS (
    SELECT *, row_number() OVER (PARTITION BY material ORDER BY week_start_date) AS step
    FROM (SELECT DISTINCT * FROM risk_signals)
),
folded AS (
    SELECT material, NULL::DATE AS week_start_date, baseline AS risk_index, 0::BIGINT AS step
    FROM series
    WHERE step = 1
    UNION ALL
    SELECT s.material, s.week_start_date,
           least(greatest(0.85 * f.risk_index + 0.15 * s.baseline + coalesce(s.shock, 0), 0), 1), s.step
    FROM folded f
    JOIN series s ON s.material = f.material AND s.step = f.step + 1
)
SELECT material, week_start_date, risk_index
FROM folded
WHERE step > 0
