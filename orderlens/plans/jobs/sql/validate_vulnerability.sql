SELECT check_name, violations, violations = 0 AS passed
FROM (
    SELECT (count(*) = 0)::BIGINT AS has_rows,
           count(*) - count(*) FILTER (material IN (SELECT material FROM dim_product)) AS material_known,
           count(*) - count(*) FILTER (risk_tier IN ('Low', 'Medium', 'High', 'Critical')) AS tier_known,
           count(*) - count(*) FILTER (status IN ('Green', 'Yellow', 'Red', 'Red-Black')) AS status_known,
           count(*) - count(*) FILTER (horizon_offset >= 0) AS horizon_not_negative,
           count(*) FILTER (horizon_offset = 0 AND report_week IS DISTINCT FROM week_start_date) AS report_week_agrees
    FROM vulnerability
) UNPIVOT (violations FOR check_name IN (COLUMNS(*)))
