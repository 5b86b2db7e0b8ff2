SELECT line_id, revision, changed_ts, ship_to_num, material, plnt_cd, order_qty,
       coalesce(delivery_block_cd, billing_block_cd, credit_block_cd) IS NOT NULL AS blocked
FROM {{current_order_lines}}
WHERE slip_days IS NULL AND cancel_cd IS NULL
