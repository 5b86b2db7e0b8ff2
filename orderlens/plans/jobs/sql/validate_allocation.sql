SELECT check_name, violations, violations = 0 AS passed
FROM (
    SELECT (count(*) = 0)::BIGINT AS has_rows,
           count(*) - count(*) FILTER (parent_code IN (SELECT material_parent_cd FROM dim_product)) AS parent_known,
           count(*) - count(*) FILTER (customer_group IN (SELECT cust_seg_cd FROM dim_customer)) AS group_known,
           count(*) - count(*) FILTER (period IN ('AM', 'PM')) AS period_known,
           count(*) - count(*) FILTER (remaining_qty >= 0) AS remaining_not_negative,
           count(*) - count(*) FILTER (pct_consumed BETWEEN 0 AND 250) AS consumed_in_range,
           count(*) FILTER (rows_like_it < rows_in_run) AS status_uniform
    FROM (
        SELECT *, count(*) OVER (PARTITION BY parent_code, calendar_dt, period, alloc_status) AS rows_like_it,
               count(*) OVER (PARTITION BY parent_code, calendar_dt, period) AS rows_in_run
        FROM allocation
    )
) UNPIVOT (violations FOR check_name IN (COLUMNS(*)))
