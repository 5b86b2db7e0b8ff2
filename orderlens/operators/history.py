"""Build the delivery history from raw order lines: planned dates, late flags and fulfilment outcomes.

The transforms expect the order feed's column names, so real and synthetic orders follow the same rules.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_add, expr, nvl2, when

from orderlens.functions import codes
from orderlens.functions.dates import add_days, date_label, trunc_to_week
from orderlens.functions.numeric import clip, whole
from orderlens.operators.dimensions import (
    HISTORY_ATTRIBUTES,
    join_dimensions,
    lane_leads,
    add_dimension_attributes,
    with_factory_names,
)
from orderlens.operators.feed import get_latest_revisions
from orderlens.operators.lookups import join_salted, materialize_and_measure
from orderlens.operators.risk import attach_weekly_risk, risk_for_week
from orderlens.sources.layouts import SETTLED_HISTORY
from orderlens.sources.months import repartition_by_month

# Days added to a lane's lead time at maximum supply risk.
RISK_LEAD_DAYS = 6

# Spark cannot prune columns through the materialized catalog, so unused columns are dropped beforehand.
_UNUSED_PRODUCT_COLUMNS = (
    "client_item_no",
    "material_parent_cd",
    "material_parent_desc",
    "each_upc",
    "case_upc",
    "case_pack_size",
    "npi_ind",
)

_FISCAL_DATES = {"mad": "order_date", "pgi": "fst_plan_gi_dt"}
_FISCAL_STYLES = {
    "fisc_yr_mo_num": "fisc_yr_mo_num",
    "fisc_yr_nbr": "iso_year",
    "fisc_yr_wk_num": "fisc_yr_wk_num",
}

# Maps the prefix of each ``_cd``/``_desc`` column pair in the history to its code expression and code list.
_CODED_COLUMNS = {
    "ordr_type": ("order_type_cd", codes.ORDER_TYPES),
    "delv_hdr_blk": ("delivery_block_cd", codes.DELIVERY_BLOCKS),
    "cancelled_rsn": (
        "if(outcome = 'cancelled', reason_cd, NULL)",
        codes.CANCELLATION_REASONS,
    ),
    "rjctn_rsn_prim": (
        "if(outcome = 'rejected', reason_cd, NULL)",
        codes.REJECTION_REASONS,
    ),
    "cut_rsn_prim": ("if(outcome = 'cut', reason_cd, NULL)", codes.CUT_REASONS),
}


def add_planned_dates(lines: DataFrame) -> DataFrame:
    """Add the planned goods issue and delivery creation dates, based on ``lane_base_lead`` and ``risk_index``."""
    lead_days = clip(
        expr(f"lane_base_lead + lead_adjust_days + {RISK_LEAD_DAYS} * risk_index"),
        low=1.0,
    )
    return lines.withColumns(
        {
            "fst_plan_gi_dt": add_days("order_date", lead_days),
            "fst_delv_crt_dt": add_days(
                "order_date", clip(lead_days - col("advance_days"), low=0.0)
            ),
        }
    )


def flag_late_shipments(lines: DataFrame) -> DataFrame:
    """Add the requested delivery date, actual ship date and late flag. A line that has not shipped is not late."""
    planned_date = col("fst_plan_gi_dt")
    ship_date = add_days(planned_date, "slip_days")
    return lines.withColumns(
        {
            "cust_req_delv_dt": date_add(planned_date, "request_offset_days"),
            "fst_actl_ship_dt": ship_date,
            "late_fl_mad_ind": when(ship_date > planned_date, "YES").otherwise("NO"),
        }
    )


def outcome() -> Column:
    """Return a line's fulfilment outcome. In order of precedence: cancelled, rejected, cut or full."""
    return expr("""CASE WHEN cancel_cd IS NOT NULL THEN 'cancelled'
                WHEN reject_cd IS NOT NULL THEN 'rejected'
                WHEN lost_fraction IS NOT NULL THEN 'cut'
                ELSE 'full' END""")


def settle_lines(lines: DataFrame) -> DataFrame:
    """Add the ``outcome``, the delivered and cut quantities, and the values at ``list_price``."""
    ordered_qty = col("order_qty")
    price = col("list_price")
    supplied_qty = nvl2(
        "lost_fraction", whole(expr("order_qty * (1 - lost_fraction)")), ordered_qty
    )
    delivered_qty = when(
        expr("cancel_cd IS NULL AND reject_cd IS NULL"), supplied_qty
    ).otherwise(0.0)
    return lines.withColumns(
        {
            "outcome": outcome(),
            "delv_qty": delivered_qty,
            "cut_qty": ordered_qty - delivered_qty,
            "ordr_val": ordered_qty * price,
            "delv_val": delivered_qty * price,
        }
    )


def label_lines(lines: DataFrame) -> DataFrame:
    """Add fiscal labels and code descriptions to planned, settled lines, and apply the history's column names.

    Only the reason code that matches the line's outcome is populated.
    """
    reason_sql = "CASE outcome WHEN 'cancelled' THEN cancel_cd WHEN 'rejected' THEN reject_cd WHEN 'cut' THEN cut_cd END"
    labels = {"cancelled_fl": expr("if(outcome = 'cancelled', 'YES', 'NO')")}
    for prefix, date_col in _FISCAL_DATES.items():
        labels |= {
            f"{prefix}_{suffix}": date_label(date_col, style)
            for suffix, style in _FISCAL_STYLES.items()
        }
    for code_prefix, (code_sql, code_list) in _CODED_COLUMNS.items():
        code = expr(code_sql)
        labels |= {
            f"{code_prefix}_cd": code,
            f"{code_prefix}_desc": code_list.describe(code),
        }
    renames = {
        "order_date": "ordr_matl_alloc_dt",
        "order_qty": "ordr_qty",
        "ship_to_num": "ship_to_cust_num",
    }
    return (
        lines.withColumn("reason_cd", expr(reason_sql))
        .withColumns(labels)
        .withColumnsRenamed(renames)
    )


def to_history_schema(lines: DataFrame) -> DataFrame:
    """Conform planned, settled lines with joined dimensions to the history schema. Missing columns are null."""
    return label_lines(add_dimension_attributes(lines, HISTORY_ATTRIBUTES)).to(
        SETTLED_HISTORY.schema
    )


def order_history(
    feed: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    locations: DataFrame,
    ratings: DataFrame,
) -> DataFrame:
    """Build the delivery history from the latest revision of each feed line, partitioned by plan month."""
    lines = get_latest_revisions(feed).withColumnRenamed("sales_doc", "cust_po_num")
    catalog = with_factory_names(products, locations).drop(
        "mfg_plnt_cd", *_UNUSED_PRODUCT_COLUMNS
    )
    # Use a full join because a material can have risk ratings without being in the catalog.
    rated_products = materialize_and_measure(
        attach_weekly_risk(catalog, ratings, "full")
    )
    lines = join_dimensions(lines, rated_products, customers, locations, feed=feed)
    lines = lines.withColumn(
        "risk_index", risk_for_week(trunc_to_week("order_date"))
    ).drop("risk_by_week")
    lines = add_planned_dates(
        join_salted(lines, lane_leads(locations), ["plnt_cd", "cust_seg_cd"])
    )
    return to_history_schema(
        settle_lines(flag_late_shipments(repartition_by_month(lines, feed)))
    )
