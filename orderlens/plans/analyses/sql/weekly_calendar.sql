SELECT iso_year, iso_week AS week_num, min(cal_date) AS week_start_date, min_by(cal_year, cal_date) AS cal_year,
       fisc_yr_wk_num, calweek, min_by(fiscper, cal_date) AS fiscper,
       row_number() OVER (ORDER BY min(cal_date) DESC) <= 104 AS in_report
FROM {{daily_calendar}}
GROUP BY iso_year, iso_week, fisc_yr_wk_num, calweek
