SELECT changed_ts::DATE AS changed_on, plnt_cd,
       count(*) AS messages,
       count(*) FILTER (revision = 1) AS first_messages,
       coalesce(sum(order_qty) FILTER (revision = 1), 0) AS first_qty,
       count(cancel_cd) AS cancellations,
       count(*) FILTER (epoch_us(received_ts) - epoch_us(changed_ts) > 86400000000) AS late_messages
FROM (SELECT DISTINCT * FROM order_feed)
GROUP BY ALL
