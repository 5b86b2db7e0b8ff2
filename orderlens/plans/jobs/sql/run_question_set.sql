SELECT question_id, if(row_count > 0, 'ok', 'empty') AS status, row_count, NULL::VARCHAR AS error_message
FROM (
    SELECT 'open_orders_for_customer', count(*) FROM {{open_orders_for_customer}}
    UNION ALL
    SELECT 'fill_rate_by_customer', count(*) FROM {{fill_rate_by_customer}}
    UNION ALL
    SELECT 'why_orders_short', count(*) FROM {{why_orders_short}}
    UNION ALL
    SELECT 'otif_style_filter', count(*) FROM {{otif_style_filter}}
    UNION ALL
    SELECT 'cut_rate_by_brand', count(*) FROM {{cut_rate_by_brand}}
    UNION ALL
    SELECT 'npi_lines_open', count(*) FROM {{npi_lines_open}}
    UNION ALL
    SELECT 'discontinued_with_open_orders', count(*) FROM {{discontinued_with_open_orders}}
    UNION ALL
    SELECT 'block_rate_by_code', count(*) FROM {{block_rate_by_code}}
    UNION ALL
    SELECT 'customers_most_blocked', count(*) FROM {{customers_most_blocked}}
    UNION ALL
    SELECT 'historical_fill_rate_by_month', count(*) FROM {{historical_fill_rate_by_month}}
    UNION ALL
    SELECT 'historical_fill_rate_by_dc_last_month', count(*) FROM {{historical_fill_rate_by_dc_last_month}}
    UNION ALL
    SELECT 'historical_dollar_fill_rate_by_banner_last_quarter', count(*)
    FROM {{historical_dollar_fill_rate_by_banner_last_quarter}}
    UNION ALL
    SELECT 'lowest_fill_rate_skus_last_month', count(*) FROM {{lowest_fill_rate_skus_last_month}}
    UNION ALL
    SELECT 'dc2_fill_rate_drop_investigation', count(*) FROM {{dc2_fill_rate_drop_investigation}}
    UNION ALL
    SELECT 'cuts_by_reason_last_month', count(*) FROM {{cuts_by_reason_last_month}}
    UNION ALL
    SELECT 'cut_share_from_allocation_last_quarter', count(*) FROM {{cut_share_from_allocation_last_quarter}}
    UNION ALL
    SELECT 'cut_trace_recent', count(*) FROM {{cut_trace_recent}}
    UNION ALL
    SELECT 'rejection_rate_by_customer_last_quarter', count(*) FROM {{rejection_rate_by_customer_last_quarter}}
    UNION ALL
    SELECT 'cancellation_rate_by_reason_this_year', count(*) FROM {{cancellation_rate_by_reason_this_year}}
    UNION ALL
    SELECT 'etd_by_lane', count(*) FROM {{etd_by_lane}}
    UNION ALL
    SELECT 'on_time_rate_last_month', count(*) FROM {{on_time_rate_last_month}}
    UNION ALL
    SELECT 'on_time_month_over_month', count(*) FROM {{on_time_month_over_month}}
    UNION ALL
    SELECT 'worst_dc_on_time_this_quarter', count(*) FROM {{worst_dc_on_time_this_quarter}}
    UNION ALL
    SELECT 'late_gi_investigation', count(*) FROM {{late_gi_investigation}}
    UNION ALL
    SELECT 'highest_vulnerability_skus', count(*) FROM {{highest_vulnerability_skus}}
    UNION ALL
    SELECT 'red_skus_next_two_weeks', count(*) FROM {{red_skus_next_two_weeks}}
    UNION ALL
    SELECT 'vreport_status_distribution_this_week', count(*) FROM {{vreport_status_distribution_this_week}}
    UNION ALL
    SELECT 'yellow_to_red_movers', count(*) FROM {{yellow_to_red_movers}}
    UNION ALL
    SELECT 'skus_on_allocation_today', count(*) FROM {{skus_on_allocation_today}}
    UNION ALL
    SELECT 'allocation_consumption_by_group_this_month', count(*) FROM {{allocation_consumption_by_group_this_month}}
    UNION ALL
    SELECT 'customers_over_90pct_allocation', count(*) FROM {{customers_over_90pct_allocation}}
    UNION ALL
    SELECT 'atp_by_dc_for_sku', count(*) FROM {{atp_by_dc_for_sku}}
    UNION ALL
    SELECT 'inbound_qty_next_4_weeks', count(*) FROM {{inbound_qty_next_4_weeks}}
) answers (question_id, row_count)
