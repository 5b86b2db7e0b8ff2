SELECT count(DISTINCT material) AS red_sku_count
FROM vulnerability
WHERE horizon_offset IN (1, 2) AND status IN ('Red', 'Red-Black')
