WITH past AS (
    SELECT cust_seg_cd, plnt_cd, fst_actl_ship_dt - fst_plan_gi_dt AS delay
    FROM historical
    WHERE fst_actl_ship_dt IS NOT NULL AND fst_plan_gi_dt IS NOT NULL
),
lanes AS (SELECT cust_seg_cd, plnt_cd, count(*) AS lines, sum(delay) / count(*) AS delay FROM past GROUP BY ALL),
segments AS (SELECT key_cust_num, min(cust_seg_cd) AS cust_seg_cd FROM dim_customer GROUP BY key_cust_num),
expected AS (
    SELECT s.line_id, s.gi_date, s.req_dlv_dt, coalesce(l.lines, 0) AS lane_lines,
           coalesce(l.delay, (SELECT sum(delay) / count(*) FROM past), 0) AS expected_delay_days
    FROM shipments s
    LEFT JOIN segments c ON c.key_cust_num = s.key_cust_num
    LEFT JOIN lanes l ON l.cust_seg_cd = c.cust_seg_cd AND l.plnt_cd = s.shpt
)
SELECT line_id, lane_lines, expected_delay_days,
       gi_date + round(expected_delay_days)::INT AS estimated_ship_dt,
       estimated_ship_dt > req_dlv_dt AS misses_request
FROM expected
