WITH sales AS (
    SELECT key_cust_num, cust_seg_cd, material_parent_cd AS parent_code,
           date_trunc('week', fst_plan_gi_dt)::DATE AS week, ordr_qty, if(cut_qty > 0, cut_qty, 0) AS cut,
           CASE WHEN rjctn_rsn_prim_cd IS NOT NULL THEN 'rejected'
                WHEN cut_rsn_prim_desc = 'Allocation' THEN 'allocation' ELSE 'other' END AS cause
    FROM historical
    LEFT JOIN dim_product USING (material)
    WHERE cancelled_fl = 'NO' AND ordr_type_desc = 'Standard' AND key_cust_num IS NOT NULL AND fst_plan_gi_dt IS NOT NULL
),
weekly AS (
    SELECT key_cust_num, cust_seg_cd, parent_code, week, coalesce(sum(ordr_qty), 0) AS ordered_cases,
           sum(cut) AS cut_cases, sum(if(cause = 'rejected', cut, 0)) AS rejected_cases,
           sum(if(cause = 'allocation', cut, 0)) AS allocation_cases, sum(if(cause = 'other', cut, 0)) AS other_cases
    FROM sales
    GROUP BY ALL
    HAVING sum(cut) > 0
)
SELECT w.*, count(a.period) AS runs, count(*) FILTER (WHERE a.alloc_status = 'On Allocation') AS rationed_runs,
       100 * coalesce(sum(a.ordered_qty), 0) / nullif(sum(a.allocated_qty), 0) AS group_pct_consumed
FROM weekly w
LEFT JOIN (SELECT DISTINCT * FROM allocation) a
    ON a.parent_code = w.parent_code AND a.customer_group = w.cust_seg_cd AND a.calendar_dt BETWEEN w.week AND w.week + 6
GROUP BY ALL
