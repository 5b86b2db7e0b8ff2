WITH lists(domain, code, description) AS (
    VALUES ('order_type', 'ZOR', 'Standard'), ('order_type', 'ZRE', 'Return'), ('order_type', 'ZFD', 'Free Goods'),
           ('order_type', 'ZSA', 'Sample'), ('order_type', 'ZIC', 'Intercompany'),
           ('cancel', 'CNCA', 'Customer No Longer Needs'), ('cancel', 'CNCB', 'Duplicate Order'),
           ('cancel', 'CNCC', 'Price Discrepancy'), ('cancel', 'CNCD', 'Found Alternate Supply'),
           ('cut', 'ALOC', 'Allocation'), ('cut', 'QLTY', 'Quality Hold'), ('cut', 'CAPY', 'Capacity Constraint'),
           ('cut', 'TRAN', 'Transportation Delay'), ('cut', 'OTHR', 'Other'),
           ('reject', 'ZA', 'Rejected - Customer Request'), ('reject', 'ZB', 'Rejected - Credit Block'),
           ('reject', 'ZC', 'Rejected - Pricing Dispute'),
           ('delivery_block', '01', 'Delivery Block - Credit Hold'),
           ('delivery_block', '02', 'Delivery Block - Customer Request'),
           ('billing_block', 'B1', 'Billing Block - Price Review'),
           ('billing_block', 'B2', 'Billing Block - Missing Documentation'),
           ('credit_block', 'C1', 'Credit Block - Over Limit'), ('credit_block', 'C2', 'Credit Block - Past Due'),
           ('allocation', 'SS', 'Short Supply'), ('allocation', 'NC', 'New Capacity Ramp'),
           ('allocation', 'QH', 'Quality Hold')
),
occurrences(domain, code, wording) AS (
    SELECT 'order_type', ordr_type_cd, ordr_type_desc FROM historical
    UNION ALL SELECT 'cancel', cancelled_rsn_cd, cancelled_rsn_desc FROM historical
    UNION ALL SELECT 'cut', cut_rsn_prim_cd, cut_rsn_prim_desc FROM historical
    UNION ALL SELECT 'cut', cut_rsn_seco_cd, cut_rsn_seco_desc FROM historical
    UNION ALL SELECT 'reject', rjctn_rsn_prim_cd, rjctn_rsn_prim_desc FROM historical
    UNION ALL SELECT 'reject', rjctn_rsn_seco_cd, rjctn_rsn_seco_desc FROM historical
    UNION ALL SELECT 'delivery_block', delv_hdr_blk_cd, delv_hdr_blk_desc FROM historical
    UNION ALL SELECT 'reject', rj, rejection_description FROM shipments
    UNION ALL SELECT 'delivery_block', delivery_block_cd, delivery_block_desc FROM shipments
    UNION ALL SELECT 'billing_block', billing_block_cd, billing_block_desc FROM shipments
    UNION ALL SELECT 'credit_block', credit_block_cd, credit_block_desc FROM shipments
    UNION ALL SELECT 'allocation', kc, kc_desc FROM allocation
),
wordings AS (SELECT *, count(*) AS times FROM occurrences WHERE code IS NOT NULL GROUP BY ALL)
SELECT domain, code, description IS NOT NULL AS listed, description, coalesce(sum(times), 0)::BIGINT AS uses,
       first(wording ORDER BY times DESC, wording) FILTER (WHERE wording IS NOT NULL) AS usual_wording,
       coalesce(sum(times) FILTER (WHERE wording IS DISTINCT FROM description), 0)::BIGINT AS differing_uses
FROM lists
FULL JOIN wordings USING (domain, code)
GROUP BY domain, code, description
