SELECT round(1000 * count(*) FILTER (gi_date <= req_dlv_dt AND confirmed_qty >= order_quantity)
             / nullif(count(*), 0)) / 10 AS otif_style_rate_pct
FROM shipments
