SELECT material, material_desc, dc, atp_eaches, atp_cases
FROM atp_snapshot
JOIN dim_product USING (material)
