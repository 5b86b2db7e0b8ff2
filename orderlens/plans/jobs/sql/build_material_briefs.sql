WITH cuts AS (
    SELECT material, cut_rsn_prim_desc AS reason, sum(cut_qty) AS cases
    FROM historical
    WHERE cut_qty > 0 AND fst_plan_gi_dt >= DATE '2026-09-21'
    GROUP BY ALL
),
receipts AS (FROM inbound_schedule WHERE inbound_week <= (SELECT min(inbound_week) + 27 FROM inbound_schedule)),
rationed AS (
    FROM allocation WHERE alloc_status = 'On Allocation' AND calendar_dt = (SELECT max(calendar_dt) FROM allocation)
),
assessed AS (FROM vulnerability WHERE horizon_offset = 0 QUALIFY week_start_date = max(week_start_date) OVER ()),
turning_red AS (FROM vulnerability WHERE horizon_offset > 0 AND status IN ('Red', 'Red-Black'))
SELECT p.material,
       coalesce((SELECT sum(atp_cases) FROM atp_snapshot WHERE material = p.material), 0) AS atp_cases,
       coalesce((SELECT sum(inbound_qty_cases) FROM receipts WHERE material = p.material), 0) AS inbound_cases,
       (SELECT count(*) FROM shipments WHERE material = p.material) AS open_lines,
       (SELECT count(*) FROM shipments WHERE material = p.material AND confirmed_qty < order_quantity) AS short_lines,
       coalesce((SELECT sum(cases) FROM cuts WHERE material = p.material), 0) AS cut_cases,
       (
           SELECT reason FROM cuts WHERE material = p.material AND reason IS NOT NULL ORDER BY cases DESC, reason LIMIT 1
       ) AS main_cut_reason,
       EXISTS (FROM rationed WHERE parent_code = p.material_parent_cd) AS on_allocation,
       (SELECT max(status) FROM assessed WHERE material = p.material) AS status,
       (SELECT min(week_start_date) FROM turning_red WHERE material = p.material) AS first_red_week
FROM dim_product p
