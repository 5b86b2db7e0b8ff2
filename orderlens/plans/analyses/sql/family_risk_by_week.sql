SELECT material_parent_cd, week_start_date, count(*) AS rated_materials, avg(assessed_risk) AS parent_risk,
       CASE WHEN parent_risk <= -0.01 OR parent_risk > 1.01 THEN NULL WHEN parent_risk > 0.85 THEN 'Red-Black'
            WHEN parent_risk > 0.65 THEN 'Red' WHEN parent_risk > 0.4 THEN 'Yellow' ELSE 'Green' END AS status
FROM (SELECT DISTINCT * FROM risk_signals)
JOIN dim_product USING (material)
WHERE assessed_risk IS NOT NULL AND material_parent_cd IS NOT NULL
GROUP BY material_parent_cd, week_start_date
