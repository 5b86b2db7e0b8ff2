SELECT s.key_cust_num,
       count(*) AS open_lines,
       count(*) FILTER (v.status IN ('Red', 'Red-Black')) AS red_lines,
       count(*) - count(v.status) AS unrated_lines,
       coalesce(sum(round(s.gts_order * 100)), 0) / 100 AS open_value,
       coalesce(sum(round(s.gts_order * 100)) FILTER (v.status IN ('Red', 'Red-Black')), 0) / 100 AS red_value
FROM shipments s
LEFT JOIN (SELECT DISTINCT * FROM vulnerability) v
       ON v.material = s.material AND v.week_start_date = date_trunc('week', s.gi_date)
GROUP BY s.key_cust_num
