SELECT sc_brnd_desc,
       count(*) AS total_lines,
       count(*) FILTER (confirmed_qty < order_quantity) AS cut_lines,
       round(1000 * cut_lines / total_lines) / 10 AS cut_rate_pct
FROM shipments
GROUP BY sc_brnd_desc
