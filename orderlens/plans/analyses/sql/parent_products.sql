SELECT material_parent_cd,
       any_value(material_parent_desc ORDER BY material) AS material_parent_desc,
       any_value(each_upc ORDER BY material) AS each_upc,
       any_value(case_upc ORDER BY material) AS case_upc,
       any_value(gbu ORDER BY material) AS gbu,
       any_value(franchise ORDER BY material) AS franchise,
       any_value(brand ORDER BY material) AS brand
FROM dim_product
WHERE material_parent_cd IS NOT NULL
GROUP BY material_parent_cd
