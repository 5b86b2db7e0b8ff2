WITH quarter_lines AS (SELECT * FROM historical WHERE fst_plan_gi_dt >= DATE '2026-06-28'),
commonest AS (
    SELECT key_cust_nm, rjctn_rsn_seco_desc AS reason
    FROM quarter_lines
    WHERE rjctn_rsn_seco_desc IS NOT NULL
    GROUP BY key_cust_nm, rjctn_rsn_seco_desc
    QUALIFY row_number() OVER (PARTITION BY key_cust_nm ORDER BY count(*) DESC, rjctn_rsn_seco_desc) = 1
)
SELECT q.key_cust_nm,
       count(*) AS total_lines,
       count(q.rjctn_rsn_prim_cd) AS rejected_lines,
       round(1000 * rejected_lines / total_lines) / 10 AS rejection_rate_pct,
       c.reason AS most_common_secondary_reason
FROM quarter_lines q
LEFT JOIN commonest c ON c.key_cust_nm IS NOT DISTINCT FROM q.key_cust_nm
GROUP BY q.key_cust_nm, c.reason
