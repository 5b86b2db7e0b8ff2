WITH eaches AS (
    SELECT material, if(case_pack_size > 0, case_pack_size, NULL) AS pack,
           coalesce(sum(qty_eaches) FILTER (dc = 'VA14' AND stock_type = 'ATP'), 0) AS va14_atp_ea,
           coalesce(sum(qty_eaches) FILTER (dc = 'VA14' AND stock_type = 'QI_HOLD'), 0) AS va14_inventory_qi_hold_ea,
           coalesce(sum(qty_eaches) FILTER (dc = 'VA14' AND stock_type = 'BLOCKED'), 0) AS va14_blocked_inventory_ea,
           coalesce(sum(qty_eaches) FILTER (dc = 'VA14' AND stock_type = 'IN_TRANSIT'), 0) AS va14_in_transit_ea,
           coalesce(sum(qty_eaches) FILTER (dc = 'VA27' AND stock_type = 'ATP'), 0) AS va27_atp_ea,
           coalesce(sum(qty_eaches) FILTER (dc = 'VA27' AND stock_type = 'QI_HOLD'), 0) AS va27_inventory_qi_hold_ea,
           coalesce(sum(qty_eaches) FILTER (dc = 'VA27' AND stock_type = 'BLOCKED'), 0) AS va27_blocked_inventory_ea,
           coalesce(sum(qty_eaches) FILTER (dc = 'VA27' AND stock_type = 'IN_TRANSIT'), 0) AS va27_in_transit_ea,
           coalesce(sum(qty_eaches) FILTER (dc = 'VE35' AND stock_type = 'ATP'), 0) AS ve35_atp_ea,
           coalesce(sum(qty_eaches) FILTER (dc = 'VE35' AND stock_type = 'QI_HOLD'), 0) AS ve35_inventory_qi_hold_ea,
           coalesce(sum(qty_eaches) FILTER (dc = 'VE35' AND stock_type = 'BLOCKED'), 0) AS ve35_blocked_inventory_ea,
           coalesce(sum(qty_eaches) FILTER (dc = 'VE35' AND stock_type = 'IN_TRANSIT'), 0) AS ve35_in_transit_ea,
           coalesce(sum(qty_eaches) FILTER (dc = 'XO52' AND stock_type = 'ATP'), 0) AS xo52_atp_ea,
           coalesce(sum(qty_eaches) FILTER (dc = 'XO52' AND stock_type = 'QI_HOLD'), 0) AS xo52_inventory_qi_hold_ea,
           coalesce(sum(qty_eaches) FILTER (dc = 'XO52' AND stock_type = 'BLOCKED'), 0) AS xo52_blocked_inventory_ea,
           coalesce(sum(qty_eaches) FILTER (dc = 'XO52' AND stock_type = 'IN_TRANSIT'), 0) AS xo52_in_transit_ea,
           coalesce(sum(qty_eaches) FILTER (stock_type = 'ATP'), 0) AS total_atp_ea,
           coalesce(sum(qty_eaches) FILTER (stock_type = 'IN_TRANSIT'), 0) AS network_in_transit_ea
    FROM dim_product
    LEFT JOIN (SELECT DISTINCT * FROM stock_lots WHERE dc IN ('VA14', 'VA27', 'VE35', 'XO52')) USING (material)
    GROUP BY material, case_pack_size
)
SELECT material,
       va14_atp_ea,
       round_even(10000 * va14_atp_ea / pack, 0) / 10000 AS va14_atp_cs,
       va14_inventory_qi_hold_ea,
       round_even(10000 * va14_inventory_qi_hold_ea / pack, 0) / 10000 AS va14_inventory_qi_hold_cs,
       va14_blocked_inventory_ea,
       round_even(10000 * va14_blocked_inventory_ea / pack, 0) / 10000 AS va14_blocked_inventory_cs,
       va14_in_transit_ea,
       round_even(10000 * va14_in_transit_ea / pack, 0) / 10000 AS va14_in_transit_cs,
       va27_atp_ea,
       round_even(10000 * va27_atp_ea / pack, 0) / 10000 AS va27_atp_cs,
       va27_inventory_qi_hold_ea,
       round_even(10000 * va27_inventory_qi_hold_ea / pack, 0) / 10000 AS va27_inventory_qi_hold_cs,
       va27_blocked_inventory_ea,
       round_even(10000 * va27_blocked_inventory_ea / pack, 0) / 10000 AS va27_blocked_inventory_cs,
       va27_in_transit_ea,
       round_even(10000 * va27_in_transit_ea / pack, 0) / 10000 AS va27_in_transit_cs,
       ve35_atp_ea,
       round_even(10000 * ve35_atp_ea / pack, 0) / 10000 AS ve35_atp_cs,
       ve35_inventory_qi_hold_ea,
       round_even(10000 * ve35_inventory_qi_hold_ea / pack, 0) / 10000 AS ve35_inventory_qi_hold_cs,
       ve35_blocked_inventory_ea,
       round_even(10000 * ve35_blocked_inventory_ea / pack, 0) / 10000 AS ve35_blocked_inventory_cs,
       ve35_in_transit_ea,
       round_even(10000 * ve35_in_transit_ea / pack, 0) / 10000 AS ve35_in_transit_cs,
       xo52_atp_ea,
       round_even(10000 * xo52_atp_ea / pack, 0) / 10000 AS xo52_atp_cs,
       xo52_inventory_qi_hold_ea,
       round_even(10000 * xo52_inventory_qi_hold_ea / pack, 0) / 10000 AS xo52_inventory_qi_hold_cs,
       xo52_blocked_inventory_ea,
       round_even(10000 * xo52_blocked_inventory_ea / pack, 0) / 10000 AS xo52_blocked_inventory_cs,
       xo52_in_transit_ea,
       round_even(10000 * xo52_in_transit_ea / pack, 0) / 10000 AS xo52_in_transit_cs,
       total_atp_ea,
       round_even(10000 * total_atp_ea / pack, 0) / 10000 AS total_atp_cs,
       network_in_transit_ea
FROM eaches
