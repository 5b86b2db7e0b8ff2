-- For tables that already have their declared layouts.
SELECT *, '' AS added_columns, '' AS retyped_columns, '' AS dropped_columns
FROM (
    SELECT 'dim_product', count(*) FROM dim_product
    UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
    UNION ALL SELECT 'dim_location', count(*) FROM dim_location
    UNION ALL SELECT 'shipments', count(*) FROM shipments
    UNION ALL SELECT 'historical', count(*) FROM historical
    UNION ALL SELECT 'allocation', count(*) FROM allocation
    UNION ALL SELECT 'vulnerability', count(*) FROM vulnerability
    UNION ALL SELECT 'atp_snapshot', count(*) FROM atp_snapshot
    UNION ALL SELECT 'inbound_schedule', count(*) FROM inbound_schedule
) sizes (table_name, row_count)
