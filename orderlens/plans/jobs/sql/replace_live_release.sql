WITH dimensions AS (
    SELECT 'dim_product' AS table_name, [material] AS key FROM dim_product
    UNION ALL SELECT 'dim_customer', [ship_to_num] FROM dim_customer
    UNION ALL SELECT 'dim_location', [plnt_cd] FROM dim_location
),
given AS (
    SELECT * FROM dimensions
    UNION ALL SELECT 'shipments', [line_id::VARCHAR] FROM shipments
    UNION ALL SELECT 'historical', [line_id::VARCHAR] FROM historical
    UNION ALL SELECT 'allocation', [parent_code, calendar_dt::VARCHAR, period, customer_group] FROM allocation
    UNION ALL SELECT 'vulnerability', [material, week_start_date::VARCHAR] FROM vulnerability
    UNION ALL SELECT 'atp_snapshot', [material, dc] FROM atp_snapshot
    UNION ALL SELECT 'inbound_schedule', [material, dc, inbound_week::VARCHAR] FROM inbound_schedule
),
rebuilt AS (
    SELECT * FROM dimensions
    UNION ALL SELECT 'shipments', [line_id::VARCHAR] FROM {{build_open_order_book}}
    UNION ALL SELECT 'historical', [line_id::VARCHAR] FROM {{build_order_history}}
    UNION ALL
    SELECT 'allocation', [parent_code, calendar_dt::VARCHAR, period, customer_group] FROM {{build_allocation_snapshot}}
    UNION ALL SELECT 'vulnerability', [material, week_start_date::VARCHAR] FROM {{build_vulnerability_report}}
    UNION ALL SELECT 'atp_snapshot', [material, dc] FROM {{build_atp_snapshot}}
    UNION ALL SELECT 'inbound_schedule', [material, dc, inbound_week::VARCHAR] FROM {{build_inbound_schedule}}
)
SELECT name AS table_name, 2 AS live_release,
       (SELECT count(*) FROM given WHERE table_name = name) AS old_rows,
       (SELECT count(*) FROM rebuilt WHERE table_name = name) AS new_rows,
       (SELECT count(*) FROM (FROM rebuilt EXCEPT FROM given) WHERE table_name = name) AS added_keys,
       (SELECT count(*) FROM (FROM given EXCEPT FROM rebuilt) WHERE table_name = name) AS removed_keys,
       (SELECT count(*) FROM (FROM given INTERSECT FROM rebuilt) WHERE table_name = name) AS kept_keys
FROM (SELECT unnest(['dim_product', 'dim_customer', 'dim_location', 'shipments', 'historical', 'allocation',
                     'vulnerability', 'atp_snapshot', 'inbound_schedule']) AS name)
