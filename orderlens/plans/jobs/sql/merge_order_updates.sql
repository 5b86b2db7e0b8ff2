WITH lines AS (
    SELECT line_id, if(line_id IN (SELECT line_id FROM historical), 'updated', 'inserted') AS origin, revision,
           material, plnt_cd, if(cancel_cd IS NULL, 'NO', 'YES') AS cancelled_fl, order_qty AS ordr_qty,
           CASE WHEN coalesce(cancel_cd, reject_cd) IS NOT NULL THEN 0 WHEN lost_fraction IS NULL THEN order_qty
                ELSE round_even(order_qty * (1 - lost_fraction), 0) END AS delv_qty
    FROM {{current_order_lines}}
)
SELECT *, ordr_qty - delv_qty AS cut_qty FROM lines
UNION ALL
SELECT line_id, 'kept', NULL, material, plnt_cd, cancelled_fl, ordr_qty, delv_qty, cut_qty
FROM historical
WHERE line_id NOT IN (SELECT line_id FROM order_feed)
