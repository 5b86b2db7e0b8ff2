WITH shown AS (
    SELECT 'dim_product' AS table_name, material AS member, ordr_matl_alloc_dt AS seen,
           unnest(['material_desc', 'gbu', 'franchise', 'category', 'brand', 'material_parent_cd']) AS attribute,
           unnest([matl_desc, regn_globl_bu_desc, regn_fran_desc, regn_cat_desc, regn_brnd_desc, NULL]) AS value
    FROM historical
    UNION ALL
    SELECT 'dim_product', material, created_on,
           unnest(['material_desc', 'gbu', 'franchise', 'category', 'brand', 'material_parent_cd']),
           unnest([matl_shrt_desc, sc_gbu_desc, sc_fran_desc, sc_cat_desc, sc_brnd_desc, matl_parnt_cd])
    FROM shipments
    UNION ALL
    SELECT 'dim_customer', ship_to_cust_num, ordr_matl_alloc_dt,
           unnest(['ship_to_nm', 'sold_to_nm', 'key_cust_num', 'key_cust_nm', 'cust_seg_cd', 'geo_clus_cust_chnl_cd']),
           unnest([ship_to_cust_nm, sold_to_cust_nm, key_cust_num, key_cust_nm, cust_seg_cd, geo_clus_cust_chnl_cd])
    FROM historical
    UNION ALL
    SELECT 'dim_location', plnt_cd, ordr_matl_alloc_dt,
           unnest(['plnt_nm', 'geo_ctry_nm']), unnest([plnt_nm, geo_ctry_nm])
    FROM historical
)
SELECT table_name, member, attribute,
       first(value ORDER BY seen DESC NULLS LAST, value) FILTER (value IS NOT NULL) AS value,
       count(DISTINCT value) AS distinct_values
FROM shown
WHERE member IS NOT NULL
GROUP BY ALL
