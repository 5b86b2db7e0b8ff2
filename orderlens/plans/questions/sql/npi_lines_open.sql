SELECT line_id, sales_doc, item, matl_shrt_desc, key_cust_nm, order_quantity, confirmed_qty
FROM shipments
WHERE npi_line_flag
