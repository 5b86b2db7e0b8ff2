WITH lines AS (
    SELECT slip_days IS NULL AND cancel_cd IS NULL AS is_open, p.material IS NULL AS is_unknown
    FROM {{current_order_lines}} f
    LEFT JOIN dim_product p ON p.material = f.material
)
SELECT *, row_count > 0 AND unknown_products = 0 AS passed
FROM (
    SELECT 'historical' AS table_name, count(*) AS row_count, count(*) FILTER (is_unknown) AS unknown_products
    FROM lines
    UNION ALL SELECT 'shipments', count(*), count(*) FILTER (is_unknown) FROM lines WHERE is_open
    UNION ALL SELECT *, 0 FROM {{dense_table_sizes}}
)
