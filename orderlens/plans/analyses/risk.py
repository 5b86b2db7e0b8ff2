"""Supply risk by material and product family, risk forecasts, and open order value at risk."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, when, zeroifnull

from orderlens.defaults import HORIZON_WEEKS
from orderlens.functions.dates import trunc_to_week
from orderlens.functions.numeric import to_cents
from orderlens.functions.risk_bands import is_red, report_status, risk_tier
from orderlens.operators.lookups import join_salted
from orderlens.operators.risk import (
    attach_current_risk,
    bounded_risk_index,
    family_weekly_risk,
)
from orderlens.operators.risk_trends import backtest_persistence, project_statuses
from orderlens.sources.tables import (
    Source,
    pin_source,
    read_open_lines,
    read_ratings,
    read_table,
)
from orderlens.sources.workspace import truncate_lineage


def supply_risk_index(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a mean-reverting risk index in [0, 1] from each material's weekly disruption signals."""
    return bounded_risk_index(read_table(spark, source, "risk_signals"))


def current_material_risk(spark: SparkSession, source: Source) -> DataFrame:
    """Return each catalog material's latest rating, tier and status. Unrated materials get the mean rating."""
    source = pin_source(spark, source)
    materials = read_table(spark, source, "dim_product").select("material")
    rated = attach_current_risk(materials, read_ratings(spark, source))
    return rated.withColumns({"risk_tier": risk_tier(), "status": report_status()})


def family_risk_by_week(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean rating and its status per product family and week, as used in allocation planning."""
    source = pin_source(spark, source)
    weekly_risk = family_weekly_risk(
        read_ratings(spark, source), read_table(spark, source, "dim_product")
    )
    return weekly_risk.withColumn("status", report_status("parent_risk"))


def status_outlook(
    spark: SparkSession, source: Source, *, weeks: int = HORIZON_WEEKS
) -> DataFrame:
    """Forecast the number of materials in each status over the coming weeks from historical transition rates."""
    return project_statuses(read_table(spark, source, "vulnerability"), weeks)


def risk_forecast_backtest(
    spark: SparkSession, source: Source, *, weeks: int = HORIZON_WEEKS
) -> DataFrame:
    """Backtest the report's persistence forecast (the current rating carried forward) at each horizon."""
    return backtest_persistence(read_ratings(spark, source), weeks)


def open_value_at_risk(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize, per banner, the open lines and value due to ship in a week when their material's status is red."""
    source = pin_source(spark, source)
    lines = read_open_lines(spark, source).withColumn(
        "week_start_date", trunc_to_week("gi_date")
    )
    # Most of the report predates the earliest open line, so filter it out before the shuffle.
    first_week = lines.agg(F.min("week_start_date")).scalar()
    recent_report = read_table(spark, source, "vulnerability").filter(
        col("week_start_date") >= first_week
    )
    statuses = truncate_lineage(
        recent_report.select("material", "week_start_date", "status").distinct()
    )
    has_red_status = is_red()
    value_cents = to_cents("gts_order")
    return (
        join_salted(lines, statuses, ["material", "week_start_date"])
        .groupBy("key_cust_num")
        .agg(
            expr("count(*) AS open_lines"),
            count_if(has_red_status).alias("red_lines"),
            expr("count_if(status IS NULL) AS unrated_lines"),
            (zeroifnull(F.sum(value_cents)) / 100).alias("open_value"),
            (zeroifnull(F.sum(when(has_red_status, value_cents))) / 100).alias(
                "red_value"
            ),
        )
    )
