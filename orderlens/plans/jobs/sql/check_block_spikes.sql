SELECT key_cust_num, delivery_block_cd, count(*) AS blocked_lines, banner_lines,
       greatest(floor(0.6 * banner_lines), 1)::BIGINT AS incident_lines,
       blocked_lines >= 5 AND blocked_lines >= 0.9 * incident_lines AS spike
FROM (SELECT *, count(*) OVER (PARTITION BY key_cust_num) AS banner_lines FROM shipments)
WHERE key_cust_num IS NOT NULL AND delivery_block_cd IS NOT NULL
GROUP BY key_cust_num, delivery_block_cd, banner_lines
