WITH latest AS (
    SELECT material, week_start_date, assessed_risk
    FROM risk_signals
    WHERE assessed_risk IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY material ORDER BY week_start_date DESC) = 1
),
rated AS (
    SELECT material, week_start_date AS risk_week,
           coalesce(assessed_risk, (SELECT avg(assessed_risk) FROM latest), 0.1) AS risk_index
    FROM dim_product
    LEFT JOIN latest USING (material)
)
SELECT *,
       CASE WHEN risk_index <= -0.01 OR risk_index > 1.01 THEN NULL WHEN risk_index > 0.75 THEN 'Critical'
            WHEN risk_index > 0.5 THEN 'High' WHEN risk_index > 0.25 THEN 'Medium' ELSE 'Low' END AS risk_tier,
       CASE WHEN risk_index <= -0.01 OR risk_index > 1.01 THEN NULL WHEN risk_index > 0.85 THEN 'Red-Black'
            WHEN risk_index > 0.65 THEN 'Red' WHEN risk_index > 0.4 THEN 'Yellow' ELSE 'Green' END AS status
FROM rated
