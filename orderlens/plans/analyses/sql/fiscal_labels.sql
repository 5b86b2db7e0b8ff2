SELECT DISTINCT line_id, revision, changed_ts::DATE AS changed_on,
       date_trunc('week', changed_ts)::DATE AS week_start_date, isoyear(changed_ts)::INT AS iso_year,
       strftime(changed_ts, '%G_wk%V') AS fisc_yr_wk_num, strftime(changed_ts, '%G%V') AS calweek,
       strftime(changed_ts, '%Y_%m') AS fisc_yr_mo_num, strftime(changed_ts, '%Y0%m') AS fiscper,
       strftime(changed_ts, '%-m/%Y') AS monthyear
FROM order_feed
