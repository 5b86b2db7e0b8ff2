SELECT line_id, sales_doc, item, matl_shrt_desc, dstn_chn_sts_cd, order_quantity
FROM shipments
WHERE dstn_chn_sts_cd IN ('32', '33')
