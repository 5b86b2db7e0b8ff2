WITH weekly AS (
    SELECT DISTINCT material, week_start_date AS week, backorder_risk_score / 100 AS risk
    FROM vulnerability
    WHERE horizon_offset = 0 AND backorder_risk_score IS NOT NULL
),
latest AS (SELECT material, arg_max(risk, week) AS risk FROM weekly GROUP BY ALL),
family AS (
    SELECT material_parent_cd, week, avg(risk) AS risk FROM weekly JOIN dim_product USING (material) GROUP BY ALL
),
paired AS (
    SELECT risk, unnest(['history_lead', 'history_slip', 'history_cut']) AS link,
           unnest([fst_plan_gi_dt - ordr_matl_alloc_dt, fst_actl_ship_dt - fst_plan_gi_dt,
                   if(cancelled_fl = 'NO' AND rjctn_rsn_prim_cd IS NULL, if(cut_qty > 0, 1, 0), NULL)]) AS outcome
    FROM historical h JOIN weekly w ON w.material = h.material AND w.week = date_trunc('week', ordr_matl_alloc_dt)
    UNION ALL
    SELECT risk, unnest(['open_lead', 'open_cut']),
           unnest([mad_date - created_on, if(confirmed_qty < order_quantity, 1, 0)])
    FROM shipments JOIN latest USING (material)
    UNION ALL SELECT risk, 'stock', atp_eaches FROM atp_snapshot JOIN latest USING (material)
    UNION ALL SELECT risk, 'inbound', inbound_qty_cases FROM inbound_schedule JOIN latest USING (material)
    UNION ALL
    SELECT risk, unnest(['rationing', 'consumption']), unnest([if(alloc_status = 'On Allocation', 1, 0), pct_consumed])
    FROM (SELECT DISTINCT * FROM allocation)
    JOIN family ON material_parent_cd = parent_code AND week = date_trunc('week', calendar_dt)
),
measured AS (
    SELECT link, count(outcome) AS pairs, regr_slope(outcome, risk) AS fitted, corr(outcome, risk) AS pearson,
           max(risk) - min(risk) > 1e-12 AND min(outcome) < max(outcome) AS varies
    FROM (SELECT unnest(['history_lead', 'history_slip', 'history_cut', 'open_lead', 'open_cut',
                         'stock', 'inbound', 'rationing', 'consumption']) AS link)
    LEFT JOIN (SELECT * FROM paired WHERE outcome IS NOT NULL) USING (link)
    GROUP BY link
)
SELECT link, pairs, if(varies, fitted, NULL) AS slope, if(varies, pearson, NULL) AS correlation,
       coalesce(if(link IN ('stock', 'inbound'), slope < 0, slope > 0), false) AS passed
FROM measured
