SELECT h.line_id, h.material, h.matl_desc, h.plnt_cd, h.fst_plan_gi_dt, h.ordr_qty, h.cut_qty, h.cut_rsn_prim_desc,
       a.parent_code, a.period, a.customer_group, a.alloc_status
FROM historical h
LEFT JOIN dim_product p ON p.material = h.material
LEFT JOIN (SELECT DISTINCT * FROM allocation) a
       ON a.parent_code = p.material_parent_cd AND a.calendar_dt = h.fst_plan_gi_dt
WHERE h.cut_qty > 0 AND h.fst_plan_gi_dt >= DATE '2026-09-21'
