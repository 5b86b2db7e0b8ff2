WITH seen AS (
    SELECT material, unnest(['VA14', 'VA27', 'VE35', 'XO52']) AS dc,
           unnest([va14_atp_ea, va27_atp_ea, ve35_atp_ea, xo52_atp_ea]) AS eaches
    FROM shipments
    WHERE material IS NOT NULL
)
SELECT material, dc, count(eaches) AS readings, min(eaches) AS min_eaches, max(eaches) AS max_eaches,
       atp_eaches AS snapshot_eaches, coalesce(bool_and(eaches = atp_eaches), false) AS consistent
FROM seen
LEFT JOIN atp_snapshot USING (material, dc)
GROUP BY material, dc, atp_eaches
