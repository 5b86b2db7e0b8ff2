WITH lanes AS (
    SELECT plnt_cd, lane.cust_seg_cd, min(lane.lane_base_lead) AS base_lead
    FROM (SELECT plnt_cd, unnest(lane_leads) AS lane FROM dim_location)
    GROUP BY ALL
),
lines AS (
    SELECT f.*, p.list_price,
           l.base_lead + f.lead_adjust_days + 6 * coalesce(r.assessed_risk, 0.15) AS raw_lead,
           if(raw_lead < 1, 1, raw_lead) AS plan_lead,
           plan_lead - f.advance_days AS note_lead
    FROM {{current_order_lines}} f
    LEFT JOIN dim_product p ON p.material = f.material
    LEFT JOIN dim_customer c ON c.ship_to_num = f.ship_to_num
    LEFT JOIN lanes l ON l.plnt_cd = f.plnt_cd AND l.cust_seg_cd = c.cust_seg_cd
    LEFT JOIN (SELECT DISTINCT * FROM risk_signals) r
           ON r.material = f.material AND r.week_start_date = date_trunc('week', f.order_date)
)
SELECT line_id, material,
       order_date + trunc(plan_lead)::INT AS fst_plan_gi_dt,
       order_date + trunc(if(note_lead < 0, 0, note_lead))::INT AS fst_delv_crt_dt,
       fst_plan_gi_dt + request_offset_days AS cust_req_delv_dt,
       fst_plan_gi_dt + trunc(slip_days)::INT AS fst_actl_ship_dt,
       if(fst_actl_ship_dt > fst_plan_gi_dt, 'YES', 'NO') AS late_fl_mad_ind,
       CASE WHEN cancel_cd IS NOT NULL THEN 'cancelled' WHEN reject_cd IS NOT NULL THEN 'rejected'
            WHEN lost_fraction IS NOT NULL THEN 'cut' ELSE 'full' END AS outcome,
       coalesce(cancel_cd, reject_cd, if(lost_fraction IS NOT NULL, cut_cd, NULL)) AS reason_cd,
       CASE outcome WHEN 'full' THEN order_qty WHEN 'cut' THEN round_even(order_qty * (1 - lost_fraction), 0)
            ELSE 0 END AS delv_qty,
       order_qty - delv_qty AS cut_qty,
       order_qty * list_price AS ordr_val,
       delv_qty * list_price AS delv_val
FROM lines
