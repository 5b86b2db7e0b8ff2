WITH assessed AS (SELECT DISTINCT * FROM vulnerability WHERE horizon_offset = 0)
SELECT status, count(*) AS sku_count
FROM assessed
WHERE week_start_date = (SELECT max(week_start_date) FROM assessed)
GROUP BY status
