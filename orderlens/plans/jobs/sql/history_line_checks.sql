SELECT line_id,
       material IN (SELECT material FROM dim_product) AS material_known,
       matl_desc IN (SELECT material_desc FROM dim_product) AS description_known,
       fst_plan_gi_dt >= ordr_matl_alloc_dt AS plan_after_order,
       delv_qty <= ordr_qty + 0.000001 AS quantity_within_ordered,
       delv_val <= ordr_val + 0.000001 AS value_within_ordered,
       abs(ordr_qty - delv_qty - cut_qty) < 0.000001 AS cut_adds_up,
       cancelled_fl IN ('YES', 'NO') AS cancel_flag_known,
       ordr_type_desc IN ('Standard', 'Return', 'Free Goods', 'Sample', 'Intercompany') AS order_type_known,
       fst_actl_ship_dt IS NULL
           OR coalesce(late_fl_mad_ind = 'YES', false) = coalesce(fst_actl_ship_dt > fst_plan_gi_dt, false)
           AS late_flag_agrees,
       (cancelled_rsn_cd IS NOT NULL) = coalesce(cancelled_fl = 'YES', false) AS cancel_reason_agrees
FROM historical
