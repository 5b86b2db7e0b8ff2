"""Queries on on-time shipping performance across all order types."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from orderlens.defaults import AS_OF
from orderlens.functions.dates import (
    Period,
    last_month,
    trunc_to_month,
    recent_days,
    rolling_quarter,
    trunc_to_week,
)
from orderlens.functions.numeric import percent, safe_divide
from orderlens.operators.lead_times import LANE_KEY
from orderlens.operators.ranking import ordered
from orderlens.operators.tallies import BY_SITE, read_tallies
from orderlens.sources.tables import Source


def _on_time_rate() -> Column:
    return percent(F.sum("on_time_lines"), expr("sum(if(is_shipped, lines, 0))")).alias(
        "on_time_rate_pct"
    )


def etd_by_lane(spark: SparkSession, source: Source) -> DataFrame:
    """Return each lane's average shipping delay against plan, in days, and its percentage of lines flagged late."""
    by_lane = (
        read_tallies(spark, source, BY_SITE).filter("is_shipped").groupBy(*LANE_KEY)
    )
    delays = by_lane.agg(
        expr("sum(lines) AS order_lines"),
        safe_divide(F.sum("delay_days"), F.sum("lines_with_delay")).alias(
            "avg_days_actual_vs_planned"
        ),
        percent(F.sum("late_lines"), F.sum("lines")).alias("pct_late"),
    )
    return ordered(delays, desc("pct_late"), *LANE_KEY)


def on_time_rate_last_month(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the percentage of last month's shipped lines that shipped by the requested date."""
    return read_tallies(spark, source, BY_SITE, last_month(as_of)).agg(_on_time_rate())


def on_time_month_over_month(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    until: date | None = None,
) -> DataFrame:
    """Return the monthly on-time rate from last month onwards."""
    tallies = read_tallies(
        spark, source, BY_SITE, Period(last_month(as_of).start, until)
    )
    return ordered(
        tallies.groupBy(trunc_to_month("fst_plan_gi_dt").alias("month")).agg(
            _on_time_rate()
        ),
        "month",
    )


def worst_dc_on_time_this_quarter(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    until: date | None = None,
) -> DataFrame:
    """Every distribution centre's on-time rate over the last three months."""
    by_dc = read_tallies(spark, source, BY_SITE, rolling_quarter(as_of, until)).groupBy(
        "plnt_cd", "plnt_nm"
    )
    return ordered(by_dc.agg(_on_time_rate()), "on_time_rate_pct", "plnt_cd", "plnt_nm")


def late_gi_investigation(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    days: int = 60,
    until: date | None = None,
    min_lines: int = 5,
    limit: int | None = 20,
) -> DataFrame:
    """The recent weeks and distribution centres with the worst on-time rate."""
    keys = ("plnt_cd", "plnt_nm", "week")
    tallies = read_tallies(spark, source, BY_SITE, recent_days(as_of, days, until))
    by_dc_week = tallies.withColumn("week", trunc_to_week("fst_plan_gi_dt")).groupBy(
        *keys
    )
    rates = by_dc_week.agg(expr("sum(lines) AS lines"), _on_time_rate())
    return ordered(
        rates.filter(col("lines") >= min_lines), "on_time_rate_pct", *keys, limit=limit
    )
