WITH sizes AS (
    SELECT (SELECT count(*) FROM dim_product) AS products,
           (SELECT count(DISTINCT material_parent_cd) FROM dim_product) AS families,
           (SELECT count(DISTINCT cust_seg_cd) FROM dim_customer) AS segments,
           (SELECT count(*) FROM dim_location WHERE is_distribution_center) AS centres
)
SELECT 'dim_product' AS table_name, products AS row_count FROM sizes
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_location', count(*) FROM dim_location
UNION ALL SELECT 'allocation', 180 * families * segments FROM sizes
UNION ALL SELECT 'vulnerability', 117 * products FROM sizes
UNION ALL SELECT 'atp_snapshot', products * centres FROM sizes
UNION ALL SELECT 'inbound_schedule', 14 * products * centres FROM sizes
