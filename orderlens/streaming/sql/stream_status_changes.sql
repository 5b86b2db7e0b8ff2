SELECT DISTINCT later.material, later.week_start_date, later.status AS latest_status,
       earlier.backorder_risk_score AS prior_score, later.backorder_risk_score AS latest_score
FROM vulnerability later
JOIN vulnerability earlier ON earlier.material = later.material AND earlier.week_start_date = later.week_start_date - 7
WHERE later.horizon_offset = 0 AND later.status IN ('Red', 'Red-Black')
  AND earlier.horizon_offset = 0 AND earlier.status = 'Yellow'
