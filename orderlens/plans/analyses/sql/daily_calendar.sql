SELECT cal_date, year(cal_date)::INT AS cal_year, month(cal_date)::INT AS cal_month, dayname(cal_date) AS day_of_week,
       isoyear(cal_date)::INT AS iso_year, week(cal_date)::INT AS iso_week,
       strftime(cal_date, '%G_wk%V') AS fisc_yr_wk_num, strftime(cal_date, '%Y_%m') AS fisc_yr_mo_num,
       strftime(cal_date, '%G%V') AS calweek, strftime(cal_date, '%Y0%m') AS fiscper
FROM (
    SELECT unnest(generate_series(min(ordr_matl_alloc_dt), max(ordr_matl_alloc_dt), INTERVAL 1 DAY))::DATE AS cal_date
    FROM historical
)
