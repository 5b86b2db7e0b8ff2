"""Queries on the weekly supply-risk report. Duplicate rows are counted once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, desc_nulls_last, expr

from orderlens.functions.risk_bands import is_red, is_yellow
from orderlens.operators.filters import filter_by_values, filter_to_latest
from orderlens.operators.ranking import ordered
from orderlens.operators.risk_trends import (
    filter_assessed_rows,
    last_two_reports_period,
)
from orderlens.sources.tables import Source, read_table


def highest_vulnerability_skus(
    spark: SparkSession,
    source: Source,
    *,
    horizon: int | None = None,
    limit: int | None = 15
) -> DataFrame:
    """Return the materials with the highest backorder risk in the report's latest week.

    That week is normally the furthest projection. Pass ``horizon=0`` to use the latest assessed week instead.
    """
    report = filter_by_values(
        read_table(spark, source, "vulnerability"), horizon_offset=horizon
    )
    scores = filter_to_latest(report, "week_start_date").select(
        "material",
        "material_desc",
        "risk_tier",
        "backorder_risk_score",
        "single_source_flag",
        "days_of_supply",
    )
    return ordered(
        scores.distinct(),
        desc_nulls_last("backorder_risk_score"),
        "material",
        limit=limit,
    )


def red_skus_next_two_weeks(
    spark: SparkSession, source: Source, *, weeks: int = 2
) -> DataFrame:
    """Count the distinct materials projected to have red status in any of the next ``weeks`` weeks."""
    red_df = read_table(spark, source, "vulnerability").filter(
        col("horizon_offset").between(1, weeks) & is_red()
    )
    return red_df.selectExpr("count(DISTINCT material) AS red_sku_count")


def vreport_status_distribution_this_week(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Count distinct materials by status in the latest assessed week."""
    latest = filter_to_latest(
        filter_assessed_rows(read_table(spark, source, "vulnerability")),
        "week_start_date",
    )
    counts = latest.groupBy("status").agg(expr("count(DISTINCT material) AS sku_count"))
    return ordered(counts, desc("sku_count"), "status")


def yellow_to_red_movers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the materials that changed from yellow in the previous report to red in the latest.

    The two weeks are chosen across the whole report, not per material, so a material missing from either is excluded.
    """
    report = read_table(spark, source, "vulnerability")
    prior, latest = last_two_reports_period(report) or (None, None)
    assessed = filter_assessed_rows(report)
    week = col("week_start_date")
    yellow_df = assessed.filter((week == prior) & is_yellow()).selectExpr(
        "material", "status AS prior_status"
    )
    red_df = assessed.filter((week == latest) & is_red()).selectExpr(
        "material", "material_desc", "status AS latest_status"
    )
    transitions = red_df.distinct().join(yellow_df.distinct(), "material")
    return transitions.select(
        "material", "material_desc", "prior_status", "latest_status"
    )
