"""Queries on historical delivery shortfalls across all order types: cuts, rejections and cancellations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, expr, struct, when

from orderlens.defaults import AS_OF
from orderlens.functions.codes import ON_ALLOCATION
from orderlens.functions.dates import (
    last_month,
    recent_days,
    rolling_quarter,
    this_year,
)
from orderlens.functions.measures import is_allocation_cut, is_cut, is_on_allocation
from orderlens.functions.numeric import grand_total, percent
from orderlens.operators.allocation import deduplicate_allocation
from orderlens.operators.dimensions import with_family
from orderlens.operators.filters import filter_by_values
from orderlens.operators.lookups import look_up
from orderlens.operators.ranking import top_n, ordered
from orderlens.operators.tallies import BY_BANNER, BY_SITE, read_tallies
from orderlens.sources.tables import Source, pin_source, read_history, read_table


def cuts_by_reason_last_month(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Return last month's cut cases by primary reason. Cancelled and rejected lines fall under a null reason."""
    by_reason = (
        read_tallies(spark, source, BY_SITE, last_month(as_of))
        .filter("is_cut")
        .groupBy("cut_rsn_prim_desc")
    )
    totals = by_reason.agg(
        expr("sum(cut_qty) AS total_cut_cases"), expr("sum(lines) AS lines")
    )
    return ordered(totals, desc("total_cut_cases"), "cut_rsn_prim_desc")


def cut_share_from_allocation_last_quarter(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    until: date | None = None,
) -> DataFrame:
    """Return the percentage of cut cases caused by allocation over the last three months."""
    cuts = read_tallies(spark, source, BY_SITE, rolling_quarter(as_of, until)).filter(
        "is_cut"
    )
    allocation_cut_qty = F.sum(when(is_allocation_cut(), col("cut_qty")).otherwise(0.0))
    return cuts.agg(
        percent(allocation_cut_qty, F.sum("cut_qty")).alias("pct_cuts_from_allocation")
    )


def cut_trace_recent(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    days: int = 7,
    until: date | None = None,
    material: str | None = None,
    collapse: bool = False,
    limit: int | None = None,
) -> DataFrame:
    """Join recent cut lines to their product family's allocation on the planned goods issue date.

    Each line appears once per allocation run and customer group on that date. With ``collapse``, each line appears
    once and is marked as on allocation if any of those rows is.
    """
    source = pin_source(spark, source)
    period = recent_days(as_of, days, until)
    cuts = filter_by_values(
        read_history(spark, source, period), material=material
    ).filter(is_cut())
    line_cols = (
        "line_id",
        "material",
        "matl_desc",
        "plnt_cd",
        "fst_plan_gi_dt",
        "ordr_qty",
        "cut_qty",
        "cut_rsn_prim_desc",
    )
    cuts = with_family(
        cuts.select(*line_cols), read_table(spark, source, "dim_product")
    )

    runs = deduplicate_allocation(
        read_table(spark, source, "allocation").filter(period.holds("calendar_dt")),
        "alloc_status",
    )
    if collapse:
        status = when(bool_or(is_on_allocation()), ON_ALLOCATION).alias("alloc_status")
        runs = runs.groupBy("parent_code", "calendar_dt").agg(status)
    run_cols = [name for name in runs.columns if name != "calendar_dt"]
    runs = runs.select(
        "parent_code",
        expr("calendar_dt AS fst_plan_gi_dt"),
        struct(*run_cols).alias("run"),
    )

    joined = look_up(cuts, runs, ["parent_code", "fst_plan_gi_dt"]).select(
        *line_cols, "run.*"
    )
    return top_n(joined, desc("fst_plan_gi_dt"), "line_id", *run_cols, limit=limit)


def rejection_rate_by_customer_last_quarter(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    until: date | None = None,
) -> DataFrame:
    """Return each banner's rejection rate and most common secondary reason over the last three months.

    Ties between reasons are broken alphabetically.
    """
    by_reason = (
        read_tallies(spark, source, BY_BANNER, rolling_quarter(as_of, until))
        .groupBy("key_cust_nm", expr("rjctn_rsn_seco_desc AS reason"))
        .agg(expr("sum(lines) AS lines"), expr("sum(rejected_lines) AS rejected"))
    )
    rates = by_reason.groupBy("key_cust_nm").agg(
        expr("sum(lines) AS total_lines"),
        expr("sum(rejected) AS rejected_lines"),
        percent(F.sum("rejected"), F.sum("lines")).alias("rejection_rate_pct"),
        expr(
            "min_by(reason, nvl2(reason, struct(-lines, reason), NULL)) AS most_common_secondary_reason"
        ),
    )
    return ordered(rates, desc("rejection_rate_pct"), "key_cust_nm")


def cancellation_rate_by_reason_this_year(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Return this year's cancelled lines by reason, as a count and as a percentage of all the year's lines."""
    tallies = read_tallies(spark, source, BY_SITE, this_year(as_of))
    is_cancelled = expr("cancelled_fl = 'YES'")
    rates = (
        tallies.groupBy(
            when(is_cancelled, col("cancelled_rsn_desc")).alias("cancelled_rsn_desc")
        )
        .agg(
            F.sum(when(is_cancelled, col("lines"))).alias("cancelled_lines"),
            expr("sum(lines) AS lines"),
        )
        .withColumn(
            "pct_of_all_lines",
            percent("cancelled_lines", grand_total("lines"), decimals=2),
        )
        .filter("cancelled_lines > 0")
        .drop("lines")
    )
    return ordered(rates, desc("cancelled_lines"), "cancelled_rsn_desc")
