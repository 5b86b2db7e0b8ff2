SELECT check_name, violations, violations = 0 AS passed
FROM (
    SELECT (count(*) = 0)::BIGINT AS has_rows,
           count(*) - count(*) FILTER (material IN (SELECT material FROM dim_product)) AS material_known,
           count(*) - count(*) FILTER (confirmed_qty <= order_quantity + 0.000001) AS confirmed_within_ordered,
           count(*) - count(*) FILTER (mad_date BETWEEN created_on AND gi_date) AS dates_in_order
    FROM shipments
) UNPIVOT (violations FOR check_name IN (COLUMNS(*)))
