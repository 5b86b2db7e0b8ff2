SELECT line_id, sales_doc, item, matl_shrt_desc, order_quantity, confirmed_qty, rj, rejection_description
FROM shipments
WHERE confirmed_qty < order_quantity
