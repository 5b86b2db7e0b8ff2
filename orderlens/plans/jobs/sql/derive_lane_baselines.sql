WITH usable AS (
    SELECT h.plnt_cd, h.cust_seg_cd,
           (h.fst_plan_gi_dt - h.ordr_matl_alloc_dt) + 0.5 - 6 * coalesce(s.assessed_risk, 0.15) AS base
    FROM historical h
    LEFT JOIN (SELECT DISTINCT material, week_start_date, assessed_risk FROM risk_signals) s
        ON s.material = h.material AND s.week_start_date = date_trunc('week', h.ordr_matl_alloc_dt)
    WHERE h.fst_plan_gi_dt >= h.ordr_matl_alloc_dt
),
lanes AS (
    SELECT plnt_cd, cust_seg_cd,
           list_min([lane.lane_base_lead FOR lane IN lane_leads IF lane.cust_seg_cd = segments.cust_seg_cd]) AS stored
    FROM dim_location, (SELECT DISTINCT cust_seg_cd FROM dim_customer WHERE cust_seg_cd IS NOT NULL) segments
    WHERE is_distribution_center
)
SELECT plnt_cd, cust_seg_cd, count(base) AS lines,
       coalesce(avg(base), (SELECT avg(base) FROM usable)) AS derived_lead,
       coalesce(stored, avg(base), (SELECT avg(base) FROM usable)) AS lane_base_lead,
       CASE WHEN stored IS NOT NULL THEN 'stored' WHEN count(base) > 0 THEN 'lane' ELSE 'overall' END AS source
FROM lanes
LEFT JOIN usable USING (plnt_cd, cust_seg_cd)
GROUP BY plnt_cd, cust_seg_cd, stored
