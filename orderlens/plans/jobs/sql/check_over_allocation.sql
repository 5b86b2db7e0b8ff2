SELECT parent_code, customer_group, count(*) AS runs, count(*) FILTER (pct_consumed > 90) AS runs_over_90,
       runs = runs_over_90 AS over_allocated
FROM (SELECT DISTINCT * FROM allocation)
GROUP BY parent_code, customer_group
