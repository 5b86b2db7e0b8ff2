WITH rated AS (
    SELECT DISTINCT material, week_start_date, assessed_risk,
           (assessed_risk > 0.4)::INT + (assessed_risk > 0.65)::INT + (assessed_risk > 0.85)::INT AS band
    FROM risk_signals
    WHERE assessed_risk BETWEEN 0 AND 1
)
SELECT a.horizon_offset,
       count(*) AS pairs,
       avg(abs(a.assessed_risk - b.assessed_risk)) AS mean_abs_error,
       sqrt(avg(pow(a.assessed_risk - b.assessed_risk, 2))) AS rms_error,
       count(*) FILTER (a.band = b.band) / count(*) AS status_hit_rate
FROM (SELECT *, unnest(range(1, 14))::INT AS horizon_offset FROM rated) a
JOIN rated b ON b.material = a.material AND b.week_start_date = a.week_start_date + 7 * a.horizon_offset
GROUP BY a.horizon_offset
