SELECT f.line_id, p.material_desc AS matl_desc, p.material_parent_cd AS matl_parnt_cd, p.gbu AS regn_globl_bu_desc,
       c.ship_to_nm AS ship_to_cust_nm, c.key_cust_num, c.key_cust_nm, c.cust_seg_cd,
       site.plnt_nm, site.geo_ctry_nm, factory.plnt_nm AS mfg_site_nm,
       p.dstn_chn_sts_cd || '-' || p.dstn_chn_sts_desc AS dstn_chn_sts_cd,
       p.category || ' - ' || p.brand AS sales_franchise,
       p.brand || ' NS' AS need_state_ds
FROM {{current_order_lines}} f
LEFT JOIN dim_product p ON p.material = f.material
LEFT JOIN dim_customer c ON c.ship_to_num = f.ship_to_num
LEFT JOIN dim_location site ON site.plnt_cd = f.plnt_cd
LEFT JOIN dim_location factory ON factory.plnt_cd = p.mfg_plnt_cd
