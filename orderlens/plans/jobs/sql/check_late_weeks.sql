SELECT *, slice_on_time < overall_on_time - 0.3 AS late_week
FROM (
    SELECT plnt_cd, date_trunc('week', fst_plan_gi_dt)::DATE AS week,
           count(*) AS lines,
           count(*) FILTER (late_fl_mad_ind = 'NO') / count(*) AS slice_on_time,
           (SELECT count(*) FILTER (late_fl_mad_ind = 'NO') / count(*) FROM historical) AS overall_on_time
    FROM historical
    WHERE plnt_cd IS NOT NULL AND fst_plan_gi_dt IS NOT NULL
    GROUP BY 1, 2
)
