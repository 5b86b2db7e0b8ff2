WITH lines AS (
    SELECT f.*, c.key_cust_num, p.list_price,
           round_even(f.order_qty * f.kept_fraction / if(p.case_pack_size > 0, p.case_pack_size, NULL), 0)
           * p.case_pack_size AS in_packs
    FROM {{current_order_lines}} f
    LEFT JOIN dim_product p ON p.material = f.material
    LEFT JOIN dim_customer c ON c.ship_to_num = f.ship_to_num
    WHERE f.slip_days IS NULL AND f.cancel_cd IS NULL
)
SELECT line_id, material, key_cust_num,
       order_date + trunc(if(lead_days < 1, 1, lead_days))::INT AS mad_date,
       mad_date + handling_days AS gi_date,
       gi_date + request_offset_days AS req_dlv_dt,
       order_qty AS order_quantity,
       CASE WHEN kept_fraction IS NULL THEN order_qty
            WHEN in_packs IS NOT NULL THEN least(greatest(in_packs, 0), order_qty) END AS confirmed_qty,
       order_qty - confirmed_qty AS unit_unconfirmed,
       order_qty * list_price AS gts_order,
       confirmed_qty * list_price AS gts_confirmed,
       unit_unconfirmed * list_price AS gts_unconfirmed,
       if(order_qty <= 0, 0, 100 * confirmed_qty / order_qty) AS ufr
FROM lines
