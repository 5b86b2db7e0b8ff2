SELECT check_name, violations, violations = 0 AS passed
FROM (
    SELECT (count(*) = 0)::BIGINT AS has_rows, count(if(COLUMNS(* EXCLUDE (line_id)), NULL, 1))
    FROM {{history_line_checks}}
) UNPIVOT (violations FOR check_name IN (COLUMNS(*)))
