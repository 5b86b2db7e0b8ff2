SELECT line_id, key_cust_num,
       row_number() OVER (PARTITION BY key_cust_num ORDER BY gi_date NULLS LAST, line_id)::INT AS due_rank,
       sales_doc, item, material, matl_shrt_desc, order_quantity, confirmed_qty, gi_date
FROM shipments
WHERE key_cust_num IS NOT NULL
QUALIFY due_rank <= 20
