SELECT h.line_id, p.material_parent_cd AS parent_code, date_trunc('week', h.fst_plan_gi_dt)::DATE AS plan_week,
       EXISTS (
           SELECT 1
           FROM allocation a
           WHERE a.parent_code = p.material_parent_cd AND a.alloc_status = 'On Allocation'
             AND date_trunc('week', a.calendar_dt) = date_trunc('week', h.fst_plan_gi_dt)
       ) AS parent_on_allocation
FROM historical h
LEFT JOIN dim_product p ON p.material = h.material
