WITH assessed AS (
    SELECT DISTINCT material, material_desc, status, dense_rank() OVER (ORDER BY week_start_date DESC) AS age
    FROM vulnerability
    WHERE horizon_offset = 0
)
SELECT later.material, later.material_desc, earlier.status AS prior_status, later.status AS latest_status
FROM assessed later
JOIN assessed earlier ON earlier.material = later.material
WHERE later.age = 1 AND later.status IN ('Red', 'Red-Black') AND earlier.age = 2 AND earlier.status = 'Yellow'
