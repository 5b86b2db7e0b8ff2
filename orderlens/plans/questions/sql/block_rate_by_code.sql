SELECT delivery_block_cd, delivery_block_desc,
       count(*) AS blocked_lines,
       round(10000 * count(*) / (SELECT count(*) FROM shipments)) / 100 AS pct_of_open_book
FROM shipments
WHERE delivery_block_cd IS NOT NULL
GROUP BY delivery_block_cd, delivery_block_desc
