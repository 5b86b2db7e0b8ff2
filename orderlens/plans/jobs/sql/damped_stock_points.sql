SELECT material, unnest((SELECT list(plnt_cd) FROM dim_location WHERE is_distribution_center)) AS dc,
       if(case_pack_size > 0, case_pack_size, NULL) AS pack,
       least(greatest(1.2 - risk_index, 0.2), 1.2) AS damping
FROM dim_product
JOIN {{current_material_risk}} USING (material)
