WITH year_lines AS (SELECT * FROM historical WHERE year(fst_plan_gi_dt) = 2026)
SELECT cancelled_rsn_desc,
       count(*) AS cancelled_lines,
       round(10000 * count(*) / (SELECT count(*) FROM year_lines)) / 100 AS pct_of_all_lines
FROM year_lines
WHERE cancelled_fl = 'YES'
GROUP BY cancelled_rsn_desc
