SELECT lot_id, 'distribution' AS site_role, material, dc, stock_type, qty_eaches
FROM stock_lots
WHERE dc IN (SELECT plnt_cd FROM dim_location WHERE is_distribution_center)
UNION
SELECT lot_id, 'manufacturing', material, dc, stock_type, qty_eaches
FROM stock_lots
WHERE dc IN (
    SELECT plnt_cd
    FROM dim_location
    WHERE is_manufacturing_site OR NOT EXISTS (SELECT 1 FROM dim_location WHERE is_manufacturing_site)
)
