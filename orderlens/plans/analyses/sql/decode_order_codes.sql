SELECT DISTINCT line_id, revision,
       CASE order_type_cd WHEN 'ZOR' THEN 'Standard' WHEN 'ZRE' THEN 'Return' WHEN 'ZFD' THEN 'Free Goods'
                          WHEN 'ZSA' THEN 'Sample' WHEN 'ZIC' THEN 'Intercompany' END AS order_type_desc,
       CASE cancel_cd WHEN 'CNCA' THEN 'Customer No Longer Needs' WHEN 'CNCB' THEN 'Duplicate Order'
                      WHEN 'CNCC' THEN 'Price Discrepancy' WHEN 'CNCD' THEN 'Found Alternate Supply' END AS cancel_desc,
       CASE cut_cd WHEN 'ALOC' THEN 'Allocation' WHEN 'QLTY' THEN 'Quality Hold' WHEN 'CAPY' THEN 'Capacity Constraint'
                   WHEN 'TRAN' THEN 'Transportation Delay' WHEN 'OTHR' THEN 'Other' END AS cut_desc,
       'Rejected - ' || CASE reject_cd WHEN 'ZA' THEN 'Customer Request' WHEN 'ZB' THEN 'Credit Block'
                                       WHEN 'ZC' THEN 'Pricing Dispute' END AS reject_desc,
       'Delivery Block - ' || CASE delivery_block_cd WHEN '01' THEN 'Credit Hold' WHEN '02' THEN 'Customer Request' END
           AS delivery_block_desc,
       'Billing Block - ' || CASE billing_block_cd WHEN 'B1' THEN 'Price Review'
                                                   WHEN 'B2' THEN 'Missing Documentation' END AS billing_block_desc,
       'Credit Block - ' || CASE credit_block_cd WHEN 'C1' THEN 'Over Limit' WHEN 'C2' THEN 'Past Due' END
           AS credit_block_desc
FROM order_feed
