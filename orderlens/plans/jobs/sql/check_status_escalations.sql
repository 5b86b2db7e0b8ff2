WITH assessed AS (SELECT * FROM vulnerability WHERE horizon_offset = 0),
dated AS (
    SELECT DISTINCT material,
           (SELECT DISTINCT week_start_date FROM assessed ORDER BY 1 DESC LIMIT 1 OFFSET 1) AS prior_week,
           (SELECT max(week_start_date) FROM assessed) AS latest_week
    FROM vulnerability
)
SELECT DISTINCT d.*, y.material IS NOT NULL AS was_yellow, r.material IS NOT NULL AS is_red,
       was_yellow AND is_red AS escalated
FROM dated d
LEFT JOIN assessed y ON y.material = d.material AND y.week_start_date = d.prior_week AND y.status = 'Yellow'
LEFT JOIN assessed r
       ON r.material = d.material AND r.week_start_date = d.latest_week AND r.status IN ('Red', 'Red-Black')
WHERE d.prior_week IS NOT NULL
