SELECT key_cust_nm, count(*) AS blocked_lines, sum(round(gts_order * 100)) / 100 AS value_on_hold
FROM shipments
WHERE coalesce(delivery_block_cd, billing_block_cd, credit_block_cd) IS NOT NULL
GROUP BY key_cust_nm
ORDER BY blocked_lines DESC, key_cust_nm NULLS LAST
LIMIT 15
