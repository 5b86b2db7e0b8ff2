WITH slices AS (
    SELECT plnt_cd, date_trunc('month', fst_plan_gi_dt)::DATE AS month,
           count(*) AS lines,
           if(coalesce(sum(ordr_qty), 0) = 0, 1, coalesce(sum(delv_qty), 0) / sum(ordr_qty)) AS slice_fill,
           (SELECT coalesce(sum(delv_qty), 0) / greatest(coalesce(sum(ordr_qty), 0), 1) FROM historical)
               AS overall_fill,
           count(*) FILTER (cut_rsn_prim_desc = 'Allocation') / count(*) AS allocation_share
    FROM historical
    WHERE plnt_cd IS NOT NULL AND fst_plan_gi_dt IS NOT NULL
    GROUP BY 1, 2
)
SELECT plnt_cd, month, lines, slice_fill, overall_fill, slice_fill < overall_fill - 0.1 AS fill_drop,
       allocation_share, allocation_share > 0.5 AS allocation_driven
FROM slices
