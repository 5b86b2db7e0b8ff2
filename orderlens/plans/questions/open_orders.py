"""Queries on the open order book: due dates, short-confirmed lines and blocked orders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, isnotnull

from orderlens.functions import measures
from orderlens.functions.numeric import to_cents, grand_total, percent
from orderlens.operators.ranking import ascending, top_n_per_group, top_n, ordered
from orderlens.sources.tables import Source, read_open_lines

_LINE_COLUMNS = ("line_id", "sales_doc", "item", "matl_shrt_desc")


def open_orders_for_customer(
    spark: SparkSession, source: Source, *, banner: str | None = None, limit: int = 20
) -> DataFrame:
    """Return the earliest-due open lines for one ``banner`` (a key_cust_num), or for each banner if omitted."""
    lines = read_open_lines(spark, source)
    lines = lines.filter(
        isnotnull("key_cust_num") if banner is None else col("key_cust_num") == banner
    )
    return top_n_per_group(
        lines, ["key_cust_num"], ascending("gi_date", "line_id"), limit, "due_rank"
    ).select(
        "line_id",
        "key_cust_num",
        "due_rank",
        "sales_doc",
        "item",
        "material",
        "matl_shrt_desc",
        "order_quantity",
        "confirmed_qty",
        "gi_date",
    )


def fill_rate_by_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Return the unit fill rate (the percentage of open eaches confirmed) for each banner name."""
    rate = measures.forward_unit_fill().alias("unit_fill_rate_pct")
    return ordered(
        read_open_lines(spark, source).groupBy("key_cust_nm").agg(rate),
        "unit_fill_rate_pct",
        "key_cust_nm",
    )


def why_orders_short(
    spark: SparkSession, source: Source, *, limit: int | None = None
) -> DataFrame:
    """Return short-confirmed open lines with their rejection reason, if any."""
    short_lines = read_open_lines(spark, source).filter(measures.is_short())
    details = short_lines.select(
        *_LINE_COLUMNS, "order_quantity", "confirmed_qty", "rj", "rejection_description"
    )
    return top_n(details, "line_id", limit=limit)


def otif_style_filter(spark: SparkSession, source: Source) -> DataFrame:
    """Return the percentage of open lines that are planned on time and confirmed in full."""
    rate = measures.percent_of_lines(measures.is_planned_otif())
    return read_open_lines(spark, source).agg(rate.alias("otif_style_rate_pct"))


def cut_rate_by_brand(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and percentage of short-confirmed open lines for each brand."""
    by_brand = read_open_lines(spark, source).groupBy("sc_brnd_desc")
    counts = by_brand.agg(
        expr("count(*) AS total_lines"),
        count_if(measures.is_short()).alias("cut_lines"),
    )
    rates = counts.withColumn("cut_rate_pct", percent("cut_lines", "total_lines"))
    return ordered(rates, desc("cut_rate_pct"), "sc_brnd_desc")


def npi_lines_open(
    spark: SparkSession, source: Source, *, limit: int | None = None
) -> DataFrame:
    """Return open lines for new product introductions (NPI)."""
    lines = read_open_lines(spark, source).filter("npi_line_flag")
    return top_n(
        lines.select(*_LINE_COLUMNS, "key_cust_nm", "order_quantity", "confirmed_qty"),
        "line_id",
        limit=limit,
    )


def discontinued_with_open_orders(
    spark: SparkSession,
    source: Source,
    *,
    statuses: Sequence[str] = ("32", "33"),
    limit: int | None = None
) -> DataFrame:
    """Return open lines for discontinued or obsolete materials. Add status 37 to include those with a replacement."""
    lines = read_open_lines(spark, source).filter(
        col("dstn_chn_sts_cd").isin(*statuses)
    )
    return top_n(
        lines.select(*_LINE_COLUMNS, "dstn_chn_sts_cd", "order_quantity"),
        "line_id",
        limit=limit,
    )


def block_rate_by_code(spark: SparkSession, source: Source) -> DataFrame:
    """Return the line count for each delivery block code and its percentage of all open lines."""
    lines = read_open_lines(spark, source)
    block_rates = (
        lines.groupBy("delivery_block_cd", "delivery_block_desc")
        .agg(expr("count(*) AS blocked_lines"))
        .withColumn(
            "pct_of_open_book",
            percent("blocked_lines", grand_total("blocked_lines"), decimals=2),
        )
        .filter("delivery_block_cd IS NOT NULL")
    )
    return ordered(
        block_rates, desc("blocked_lines"), "delivery_block_cd", "delivery_block_desc"
    )


def customers_most_blocked(
    spark: SparkSession, source: Source, *, limit: int | None = 15
) -> DataFrame:
    """Return the banners with the most blocked lines (any block type) and their order value on hold."""
    grouped = (
        read_open_lines(spark, source)
        .filter(measures.is_blocked())
        .groupBy("key_cust_nm")
    )
    totals = grouped.agg(
        expr("count(*) AS blocked_lines"),
        (F.sum(to_cents("gts_order")) / 100).alias("value_on_hold"),
    )
    return ordered(totals, desc("blocked_lines"), "key_cust_nm", limit=limit)
