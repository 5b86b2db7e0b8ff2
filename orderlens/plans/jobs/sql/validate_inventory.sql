SELECT 'atp_snapshot' AS table_name, check_name, violations, violations = 0 AS passed
FROM (
    SELECT (count(*) = 0)::BIGINT AS has_rows,
           count(*) FILTER (p.material IS NULL OR l.plnt_cd IS NULL) AS keys_known,
           count(*) - count(*) FILTER (abs(atp_cases - atp_eaches / nullif(case_pack_size, 0)) < 0.01)
               AS cases_match_eaches
    FROM atp_snapshot s
    LEFT JOIN dim_product p ON p.material = s.material
    LEFT JOIN dim_location l ON l.plnt_cd = s.dc
) UNPIVOT (violations FOR check_name IN (COLUMNS(*)))
UNION ALL
SELECT 'inbound_schedule', check_name, violations, violations = 0
FROM (
    SELECT (count(*) = 0)::BIGINT AS has_rows,
           count(*) FILTER (p.material IS NULL OR l.plnt_cd IS NULL) AS keys_known,
           count(*) - count(*) FILTER (inbound_qty_cases >= 0) AS quantity_not_negative
    FROM inbound_schedule s
    LEFT JOIN dim_product p ON p.material = s.material
    LEFT JOIN dim_location l ON l.plnt_cd = s.dc
) UNPIVOT (violations FOR check_name IN (COLUMNS(*)))
