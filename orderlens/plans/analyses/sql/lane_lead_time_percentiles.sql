SELECT cust_seg_cd, plnt_cd, month, len(leads) AS lines,
       leads[(50 * lines + 99) // 100] AS p50_days,
       leads[(90 * lines + 99) // 100] AS p90_days,
       leads[(99 * lines + 99) // 100] AS p99_days
FROM (
    SELECT cust_seg_cd, plnt_cd, date_trunc('month', ordr_matl_alloc_dt)::DATE AS month,
           list_sort(list((fst_actl_ship_dt - ordr_matl_alloc_dt)::INT)) AS leads
    FROM historical
    WHERE ordr_matl_alloc_dt IS NOT NULL AND fst_actl_ship_dt IS NOT NULL
    GROUP BY ALL
)
