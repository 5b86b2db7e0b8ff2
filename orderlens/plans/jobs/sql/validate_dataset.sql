WITH outcomes AS (
    SELECT 'shipments' AS table_name, * FROM {{validate_shipments}}
    UNION ALL SELECT 'historical', * FROM {{validate_historical}}
    UNION ALL SELECT 'allocation', * FROM {{validate_allocation}}
    UNION ALL SELECT 'vulnerability', * FROM {{validate_vulnerability}}
    UNION ALL SELECT * FROM {{validate_inventory}}
)
SELECT table_name,
       count(*)::INT AS checks,
       (count(*) FILTER (NOT o.passed))::INT AS failed_checks,
       sum(o.violations)::BIGINT AS violations,
       coalesce(string_agg(check_name, ',' ORDER BY check_name) FILTER (NOT o.passed), '') AS failed_names,
       bool_and(o.passed) AS passed,
       bool_and(bool_and(o.passed)) OVER () AS dataset_ok
FROM outcomes o
GROUP BY table_name
