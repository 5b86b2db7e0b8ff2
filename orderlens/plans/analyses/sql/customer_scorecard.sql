WITH banners AS (SELECT key_cust_num FROM historical UNION SELECT key_cust_num FROM shipments),
realised AS (
    SELECT key_cust_num,
           count(*) AS lines,
           round(1000 * sum(delv_qty) / nullif(sum(ordr_qty), 0)) / 10 AS units,
           round(1000 * sum(round(delv_val * 100)) / nullif(sum(round(ordr_val * 100)), 0)) / 10 AS dollars
    FROM historical
    WHERE cancelled_fl = 'NO' AND ordr_type_desc = 'Standard'
    GROUP BY key_cust_num
),
confirmed AS (
    SELECT key_cust_num,
           count(*) AS lines,
           round(1000 * sum(confirmed_qty) / nullif(sum(order_quantity), 0)) / 10 AS units,
           round(1000 * sum(round(gts_confirmed * 100)) / nullif(sum(round(gts_order * 100)), 0)) / 10 AS dollars
    FROM shipments
    GROUP BY key_cust_num
)
SELECT b.key_cust_num, coalesce(r.lines, 0) AS history_lines, coalesce(c.lines, 0) AS open_lines,
       r.units AS realised_unit_pct, r.dollars AS realised_dollar_pct,
       c.units AS forward_unit_pct, c.dollars AS forward_dollar_pct
FROM banners b
LEFT JOIN realised r ON r.key_cust_num = b.key_cust_num
LEFT JOIN confirmed c ON c.key_cust_num = b.key_cust_num
WHERE b.key_cust_num IS NOT NULL
