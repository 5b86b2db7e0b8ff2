SELECT *, 0::BIGINT AS unknown_keys
FROM (
    SELECT 'shipments' AS table_name, 10 * count(*) AS row_count FROM dim_product
    UNION ALL SELECT 'historical', 100 * count(*) FROM dim_product
    UNION ALL SELECT * FROM {{dense_table_sizes}}
)
