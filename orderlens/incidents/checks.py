"""Incident detection. Each check evaluates every slice of a table, so it detects both real and injected incidents."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, greatest, lit, when

from orderlens.functions.dates import Period
from orderlens.functions.measures import is_allocation_cut
from orderlens.functions.numeric import grand_total
from orderlens.functions.risk_bands import is_red, is_yellow
from orderlens.incidents import record
from orderlens.incidents.overlays import BLOCKED_LINES_QUOTA
from orderlens.incidents.record import Incident
from orderlens.operators.allocation import ALERT_PCT_CONSUMED, deduplicate_allocation
from orderlens.operators.filters import filter_by_values
from orderlens.sources.tables import (
    Source,
    Tables,
    pin_source,
    read_tables,
    create_small_df,
    union_all,
)
from orderlens.sources.workspace import truncate_lineage

# Detection thresholds: how far a slice must fall below the overall rate, and the minimum blocked lines for a spike.
FILL_DROP_MARGIN = 0.1
ON_TIME_MARGIN = 0.3
MIN_SPIKE_LINES = 5

REPORT_SCHEMA = (
    "incident string, check_name string, target string, slice_rows bigint, measured double, threshold double,"
    " passed boolean"
)


class _CheckSpec(NamedTuple):
    """A check's flag column and the SQL aggregates reported for an incident's slices."""

    flag: str
    slice_rows: str
    measured: str
    threshold: str


_CHECK_SPECS = {
    record.FILL_DROP: (
        _CheckSpec(
            "fill_drop",
            "sum(lines)",
            "max(slice_fill)",
            f"max(overall_fill) - {FILL_DROP_MARGIN}D",
        ),
        _CheckSpec("allocation_driven", "sum(lines)", "max(allocation_share)", "0.5D"),
    ),
    record.CUSTOMER_BLOCK: (
        _CheckSpec(
            "spike",
            "sum(banner_lines)",
            "coalesce(sum(blocked_lines), 0)",
            f"greatest({MIN_SPIKE_LINES}, 9 * sum(incident_lines) / 10)",
        ),
    ),
    record.STATUS_ESCALATION: (
        _CheckSpec("was_yellow", "{targets}", "count_if(was_yellow)", "{targets}"),
        _CheckSpec("is_red", "{targets}", "count_if(is_red)", "{targets}"),
    ),
    record.OVER_ALLOCATION: (
        _CheckSpec("over_allocated", "sum(runs)", "sum(runs_over_90)", "sum(runs)"),
    ),
    record.LATE_WEEK: (
        _CheckSpec(
            "late_week",
            "sum(lines)",
            "max(slice_on_time)",
            f"max(overall_on_time) - {ON_TIME_MARGIN}D",
        ),
    ),
}


def detect_fill_drops(
    history: DataFrame, period: Column, weight: str = "1"
) -> DataFrame:
    """Flag fill rates well below the overall rate per site and ``period``, and whether allocation is the cause.

    For pre-aggregated history, ``weight`` names the column that holds each row's order line count.
    """
    slices = history.groupBy("plnt_cd", period.alias("period")).agg(
        expr(f"sum({weight}) AS lines"),
        expr("coalesce(sum(delv_qty), 0) AS delivered"),
        expr("sum(ordr_qty) AS ordered"),
        F.sum(when(is_allocation_cut(), expr(weight)).otherwise(0)).alias(
            "allocation_lines"
        ),
    )
    return (
        slices.withColumn(
            "slice_fill", expr("coalesce(try_divide(delivered, ordered), 1)")
        )
        .withColumn(
            "overall_fill",
            grand_total("delivered") / greatest(grand_total("ordered"), lit(1)),
        )
        .filter("plnt_cd IS NOT NULL AND period IS NOT NULL")
        .selectExpr(
            "* EXCEPT (delivered, ordered, allocation_lines)",
            f"slice_fill < overall_fill - {FILL_DROP_MARGIN}D AS fill_drop",
            "allocation_lines / lines AS allocation_share",
            "2 * allocation_lines > lines AS allocation_driven",
        )
    )


def detect_late_periods(
    history: DataFrame, period: Column, weight: str = "1"
) -> DataFrame:
    """Flag on-time-to-plan rates well below the overall rate per site and ``period``, weighting rows by ``weight``."""
    slices = history.groupBy("plnt_cd", period.alias("period"))
    return (
        slices.agg(
            expr(f"sum({weight}) AS lines"),
            expr(f"sum(if(late_fl_mad_ind = 'NO', {weight}, 0)) AS punctual"),
        )
        .withColumn("slice_on_time", expr("punctual / lines"))
        .withColumn("overall_on_time", grand_total("punctual") / grand_total("lines"))
        .filter("plnt_cd IS NOT NULL AND period IS NOT NULL")
        .drop("punctual")
        .withColumn(
            "late_week", expr(f"slice_on_time < overall_on_time - {ON_TIME_MARGIN}D")
        )
    )


def detect_block_spikes(order_book: DataFrame) -> DataFrame:
    """Flag each banner and delivery block whose blocked line count reaches 90% of the expected incident size."""
    block_counts = (
        order_book.filter("key_cust_num IS NOT NULL")
        .groupBy("key_cust_num", "delivery_block_cd")
        .agg(expr("count(*) AS blocked_lines"))
    )
    return (
        block_counts.withColumn(
            "banner_lines",
            F.sum("blocked_lines").over(Window.partitionBy("key_cust_num")),
        )
        .filter("delivery_block_cd IS NOT NULL")
        .withColumn("incident_lines", BLOCKED_LINES_QUOTA.of("banner_lines"))
        .withColumn(
            "spike",
            expr(
                f"blocked_lines >= {MIN_SPIKE_LINES} AND 10 * blocked_lines >= 9 * incident_lines"
            ),
        )
    )


def detect_status_escalations(report: DataFrame, weeks: Period | None) -> DataFrame:
    """Flag materials whose status was yellow in the first of two ``weeks`` and red in the second.

    Return an empty DataFrame if ``weeks`` is None, since there is nothing to compare.
    """
    prior_week, latest_week = (lit(day).cast("date") for day in weeks or (None, None))

    def has_status_in_week(week: Column, status: Column) -> Column:
        return (
            count_if(
                expr("horizon_offset = 0") & (col("week_start_date") == week) & status
            )
            > 0
        )

    by_material = report.filter(lit(weeks is not None)).groupBy("material")
    return by_material.agg(
        prior_week.alias("prior_week"),
        latest_week.alias("latest_week"),
        has_status_in_week(prior_week, is_yellow()).alias("was_yellow"),
        has_status_in_week(latest_week, is_red()).alias("is_red"),
    ).withColumn("escalated", expr("was_yellow AND is_red"))


def detect_over_allocations(allocation: DataFrame) -> DataFrame:
    """Flag each product family and customer group that consumed more than 90% of its allocation in every run."""
    grouped = deduplicate_allocation(allocation, "pct_consumed").groupBy(
        "parent_code", "customer_group"
    )
    alert_runs = expr(f"count_if(pct_consumed > {ALERT_PCT_CONSUMED}) AS runs_over_90")
    return grouped.agg(expr("count(*) AS runs"), alert_runs).withColumn(
        "over_allocated", expr("runs = runs_over_90")
    )


def _summarize_history(history: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Pre-aggregate history to the grain needed to check ``periods``, keeping line counts and earliest plan dates."""
    period_flags = (period.holds("fst_plan_gi_dt") for period in periods)
    return history.groupBy(
        "plnt_cd", "cut_rsn_prim_desc", "late_fl_mad_ind", *period_flags
    ).agg(
        expr("count(*) AS lines"),
        expr("min(fst_plan_gi_dt) AS fst_plan_gi_dt"),
        expr("sum(ordr_qty) AS ordr_qty"),
        expr("sum(delv_qty) AS delv_qty"),
    )


def _get_target_slices(tables: Tables, incident: Incident) -> tuple[DataFrame, int]:
    """Return the detector output for an incident's target slices, and the expected number of slices."""

    def period_key() -> Column:
        return when(incident.period.holds("fst_plan_gi_dt"), incident.period.start)

    match incident.name, incident.target:
        case record.FILL_DROP, (dc,):
            return (
                filter_by_values(
                    detect_fill_drops(tables["history_summary"], period_key(), "lines"),
                    plnt_cd=dc,
                ),
                1,
            )
        case record.CUSTOMER_BLOCK, (banner,):
            return (
                filter_by_values(
                    detect_block_spikes(tables["shipments"]),
                    key_cust_num=banner,
                    **incident.details,
                ),
                1,
            )
        case record.STATUS_ESCALATION, materials:
            slices = detect_status_escalations(tables["vulnerability"], incident.period)
            return slices.filter(col("material").isin(*materials)), len(materials)
        case record.OVER_ALLOCATION, (parent, group):
            return (
                filter_by_values(
                    detect_over_allocations(tables["allocation"]),
                    parent_code=parent,
                    customer_group=group,
                ),
                1,
            )
        case record.LATE_WEEK, (dc,):
            return (
                filter_by_values(
                    detect_late_periods(
                        tables["history_summary"], period_key(), "lines"
                    ),
                    plnt_cd=dc,
                ),
                1,
            )
    raise ValueError(f"no check looks for {incident}")


def _evaluate_incident(tables: Tables, incident: Incident) -> DataFrame:
    slices, n_targets = _get_target_slices(tables, incident)
    checks_sql = ", ".join(
        f"struct('{flag}' AS check_name, bigint(coalesce({slice_rows}, 0)) AS slice_rows,"
        f" double({measured}) AS measured, double({threshold}) AS threshold, count_if({flag}) = {n_targets} AS passed)"
        for flag, slice_rows, measured, threshold in _CHECK_SPECS[incident.name]
    )
    results = slices.selectExpr(
        f"array({checks_sql.format(targets=n_targets)}) AS tests"
    ).selectExpr("inline(tests)")
    return results.withColumns(
        {"incident": lit(incident.name), "target": lit(",".join(incident.target))}
    )


def check_incidents(
    spark: SparkSession, tables: Tables, incidents: Sequence[Incident]
) -> DataFrame:
    """Check each incident at its recorded target and dates. The five incidents produce seven ``REPORT_SCHEMA`` rows.

    A target with no rows fails. An incident that was never applied has null metrics and a null ``passed`` value.
    """
    unapplied_rows = [
        (incident.name, spec.flag, None, 0, None, None, None)
        for incident in incidents
        if not incident.applied
        for spec in _CHECK_SPECS[incident.name]
    ]
    applied = [incident for incident in incidents if incident.applied]
    if periods := [
        incident.period
        for incident in applied
        if incident.name in (record.FILL_DROP, record.LATE_WEEK)
    ]:
        tables = {
            **tables,
            "history_summary": truncate_lineage(
                _summarize_history(tables["historical"], periods)
            ),
        }
    result_dfs = [_evaluate_incident(tables, incident) for incident in applied]
    return union_all(
        [create_small_df(spark, unapplied_rows, REPORT_SCHEMA), *result_dfs]
    )


def check_recorded_incidents(spark: SparkSession, source: Source) -> DataFrame:
    """Run ``check_incidents`` on a stored dataset, using the incidents recorded in its log."""
    source = pin_source(spark, source)
    tables = read_tables(
        spark, source, ["shipments", "historical", "allocation", "vulnerability"]
    )
    return check_incidents(spark, tables, record.recorded_incidents(spark, source))
