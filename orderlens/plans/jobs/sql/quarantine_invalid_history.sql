SELECT line_id, count(*)::INT AS broken_count, string_agg(check_name, ',' ORDER BY check_name) AS broken_checks
FROM {{history_line_checks}} UNPIVOT INCLUDE NULLS (holds FOR check_name IN (COLUMNS(* EXCLUDE (line_id))))
WHERE holds IS NOT TRUE
GROUP BY line_id
