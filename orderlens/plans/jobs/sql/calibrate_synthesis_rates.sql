WITH ratings AS (SELECT DISTINCT material, week_start_date, assessed_risk FROM risk_signals WHERE assessed_risk IS NOT NULL),
latest AS (SELECT material, arg_max(assessed_risk, week_start_date) AS risk FROM ratings GROUP BY ALL),
open_lines AS (
    SELECT s.*, coalesce(latest.risk, (SELECT avg(risk) FROM latest), 0.1) AS risk
    FROM shipments s
    LEFT JOIN latest USING (material)
),
uncancelled AS (
    SELECT h.*, linked.parent_on_allocation, coalesce(r.assessed_risk, 0.15) AS risk
    FROM historical h
    JOIN {{link_allocation_weeks}} linked USING (line_id)
    LEFT JOIN ratings r ON r.material = h.material AND r.week_start_date = date_trunc('week', h.ordr_matl_alloc_dt)
    WHERE cancelled_fl IS DISTINCT FROM 'YES'
),
to_supply AS (FROM uncancelled WHERE rjctn_rsn_prim_cd IS NULL),
trials(setting, hit, exposure) AS (
    SELECT 'npi_rate', npi_ind, 1::DOUBLE FROM dim_product
    UNION ALL SELECT 'inbound_receipt_probability', inbound_qty_cases > 0, 1 FROM inbound_schedule
    UNION ALL SELECT 'delivery_block_rate', delivery_block_cd IS NOT NULL, 1 FROM shipments
    UNION ALL SELECT 'billing_block_rate', billing_block_cd IS NOT NULL, 1 FROM shipments
    UNION ALL SELECT 'credit_block_rate', credit_block_cd IS NOT NULL, 1 FROM shipments
    UNION ALL SELECT 'future_dated_po_rate', future_dated_po_flag, 1 FROM shipments
    UNION ALL SELECT 'cut_probability', confirmed_qty < order_quantity, 0.5 + least(greatest(risk, 0), 1) FROM open_lines
    UNION ALL SELECT 'historical_open_rate', fst_actl_ship_dt IS NULL, 1 FROM historical
    UNION ALL SELECT 'historical_cancellation_rate', cancelled_fl = 'YES', 1 FROM historical
    UNION ALL SELECT 'historical_rejection_rate', rjctn_rsn_prim_cd IS NOT NULL, 1 FROM uncancelled
    UNION ALL SELECT 'historical_cut_probability', cut_qty > 0, 0.5 + least(greatest(risk, 0), 1) FROM to_supply
    UNION ALL SELECT 'allocation_cut_bias', cut_rsn_prim_cd = 'ALOC', 1 FROM to_supply
              WHERE cut_qty > 0 AND parent_on_allocation
),
settings(setting) AS (
    VALUES ('npi_rate'), ('inbound_receipt_probability'), ('delivery_block_rate'), ('billing_block_rate'),
           ('credit_block_rate'), ('future_dated_po_rate'), ('cut_probability'), ('historical_open_rate'),
           ('historical_cancellation_rate'), ('historical_rejection_rate'), ('historical_cut_probability'),
           ('allocation_cut_bias')
)
SELECT setting, count(exposure) AS trials, count(*) FILTER (WHERE hit) AS hits, hits / sum(exposure) AS rate
FROM settings
LEFT JOIN trials USING (setting)
GROUP BY setting
