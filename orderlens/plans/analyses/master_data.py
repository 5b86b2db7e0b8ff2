"""Calendars, product families, banner names, and order messages enriched with master data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from orderlens.defaults import REPORT_WEEKS
from orderlens.functions.dates import date_labels, trunc_to_week
from orderlens.operators import calendars, dimensions
from orderlens.operators.feed import (
    CODE_LISTS,
    get_latest_revisions,
    decode_codes,
    deduplicate_messages,
)
from orderlens.operators.names import assign_unique_names
from orderlens.sources.layouts import DIMENSION_TABLES
from orderlens.sources.tables import (
    Source,
    pin_source,
    read_history,
    read_table,
    read_tables,
)


def daily_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Build the date dimension, with fiscal labels, from the first to the last order in the history."""
    return calendars.build_daily_calendar(
        calendars.get_date_span(read_history(spark, source), "ordr_matl_alloc_dt")
    )


def weekly_calendar(
    spark: SparkSession, source: Source, *, report_weeks: int = REPORT_WEEKS
) -> DataFrame:
    """Build the week dimension over the order history's date range, flagging the weeks covered by the risk report."""
    return calendars.build_weekly_calendar(
        calendars.get_date_span(read_history(spark, source), "ordr_matl_alloc_dt"),
        report_weeks,
    )


def parent_products(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up the catalog to one row per product family for use in allocation."""
    return dimensions.product_families(read_table(spark, source, "dim_product"))


def disambiguate_customer_names(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each banner a unique display name, so that reports do not merge banners with the same name."""
    banners = read_table(spark, source, "dim_customer").groupBy("key_cust_num")
    return assign_unique_names(
        banners.agg(expr("min(key_cust_nm) AS key_cust_nm")),
        "key_cust_num",
        "key_cust_nm",
    )


def fiscal_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Label each order message with the fiscal week and month of its change date, in each reporting format."""
    messages = deduplicate_messages(
        read_table(spark, source, "order_feed"), expr("date(changed_ts) AS changed_on")
    )
    styles = (
        "iso_year",
        "fisc_yr_wk_num",
        "calweek",
        "fisc_yr_mo_num",
        "fiscper",
        "monthyear",
    )
    return messages.select(
        "*",
        trunc_to_week("changed_on").alias("week_start_date"),
        *date_labels("changed_on", *styles),
    )


def decode_order_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Replace each order message's order type, reason and block codes with their descriptions."""
    code_cols = [f"{prefix}_cd" for prefix in CODE_LISTS]
    return decode_codes(
        deduplicate_messages(read_table(spark, source, "order_feed"), *code_cols)
    ).drop(*code_cols)


def enrich_order_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each order line's latest revision with product, customer and site attributes and reporting labels."""
    source = pin_source(spark, source)
    feed = read_table(spark, source, "order_feed").select(
        "line_id", "revision", "material", "ship_to_num", "plnt_cd"
    )
    products, customers, locations = read_tables(
        spark, source, DIMENSION_TABLES
    ).values()
    products = dimensions.with_factory_names(products, locations)
    lines = dimensions.join_dimensions(
        get_latest_revisions(feed), products, customers, locations, feed=feed
    )
    return dimensions.add_dimension_attributes(
        lines, dimensions.ORDER_BOOK_ATTRIBUTES | dimensions.HISTORY_ATTRIBUTES
    ).select(
        "line_id",
        "matl_desc",
        "matl_parnt_cd",
        "regn_globl_bu_desc",
        "ship_to_cust_nm",
        "key_cust_num",
        "key_cust_nm",
        "cust_seg_cd",
        "plnt_nm",
        "geo_ctry_nm",
        "mfg_site_nm",
        "dstn_chn_sts_cd",
        "sales_franchise",
        "need_state_ds",
    )
