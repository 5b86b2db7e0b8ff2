"""Jobs that inject simulated incidents into a copy of a dataset, and detect incidents in any dataset.

An overlay job writes each modified table in full, with a ``changed`` column, and records its target and
dates in the ``incidents`` table. See ``orderlens.incidents.overlays`` for how default targets are selected.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from orderlens.defaults import AS_OF, SEED
from orderlens.functions.dates import trunc_to_month, trunc_to_week
from orderlens.incidents import checks, overlays
from orderlens.incidents.record import LOG_TABLE, write_with_incidents
from orderlens.operators.allocation import deduplicate_allocation
from orderlens.operators.risk_trends import last_two_reports_period
from orderlens.quality.report import report_failures, store_outcomes
from orderlens.sources.folders import PathLike
from orderlens.sources.tables import (
    Source,
    Tables,
    discover_tables,
    match_source_partitioning,
    resolve_output_folder,
    pin_source,
    read_history,
    read_open_lines,
    read_table,
    read_whole_tables,
)


def _write_overlay(
    spark: SparkSession,
    source: Source,
    output_dir: PathLike | None,
    overlay: overlays.Overlay,
) -> Tables:
    folder = resolve_output_folder(spark, source, output_dir, overlay.incident.name)
    return write_with_incidents(
        spark,
        match_source_partitioning(spark, source, overlay.tables),
        [overlay.incident],
        folder,
    )


def overlay_fill_drop(
    spark: SparkSession,
    source: Source,
    output_dir: PathLike | None = None,
    *,
    as_of: date = AS_OF,
    seed: int = SEED,
    dc: str | None = None,
    reassign: bool = True,
) -> DataFrame:
    """What if one distribution centre had served last month, and allocation had cut most of every line?"""
    history, locations = read_whole_tables(
        spark, source, ["historical", "dim_location"]
    ).values()
    overlay = overlays.fill_drop(
        history, locations, as_of, seed, dc=dc, reassign=reassign
    )
    return _write_overlay(spark, source, output_dir, overlay)["historical"].select(
        "line_id",
        "changed",
        "plnt_cd",
        "cancelled_fl",
        "cancelled_rsn_cd",
        "cut_rsn_prim_cd",
        "ordr_qty",
        "ordr_val",
        "cut_qty",
        "delv_qty",
        "delv_val",
    )


def overlay_customer_block(
    spark: SparkSession,
    source: Source,
    output_dir: PathLike | None = None,
    *,
    seed: int = SEED,
    banner: str | None = None,
    code: str = "01",
) -> DataFrame:
    """Simulate a single delivery block on 60% of a banner's open lines."""
    (order_book,) = read_whole_tables(spark, source, ["shipments"]).values()
    overlay = overlays.customer_block(order_book, seed, banner=banner, code=code)
    stored = _write_overlay(spark, source, output_dir, overlay)["shipments"]
    return stored.select(
        "line_id", "key_cust_num", "changed", "delivery_block_cd", "delivery_block_desc"
    )


def overlay_status_escalation(
    spark: SparkSession,
    source: Source,
    output_dir: PathLike | None = None,
    *,
    seed: int = SEED,
    materials: Sequence[str] | None = None,
) -> DataFrame:
    """Simulate five materials that have just escalated from yellow to red and are projected to stay red."""
    (report,) = read_whole_tables(spark, source, ["vulnerability"]).values()
    overlay = overlays.status_escalation(report, seed, materials=materials)
    stored = _write_overlay(spark, source, output_dir, overlay)["vulnerability"]
    risk_columns = ("status", "risk_tier", "backorder_risk_score", "days_of_supply")
    return stored.select(
        "material", "week_start_date", "horizon_offset", "changed", *risk_columns
    ).distinct()


def overlay_over_allocation(
    spark: SparkSession,
    source: Source,
    output_dir: PathLike | None = None,
    *,
    seed: int = SEED,
    parent: str | None = None,
    group: str | None = None,
) -> DataFrame:
    """Simulate a product family on allocation, with one customer group having consumed nearly all of its share."""
    tables = read_whole_tables(
        spark, source, ["allocation", "historical", "dim_product"]
    )
    overlay = overlays.over_allocation(
        *tables.values(), seed, parent=parent, group=group
    )
    stored = _write_overlay(spark, source, output_dir, overlay)["allocation"]
    quantity_columns = ("allocated_qty", "ordered_qty", "remaining_qty", "pct_consumed")
    return deduplicate_allocation(
        stored, "changed", "alloc_status", "kc", *quantity_columns
    )


def overlay_late_week(
    spark: SparkSession,
    source: Source,
    output_dir: PathLike | None = None,
    *,
    as_of: date = AS_OF,
    seed: int = SEED,
    dc: str | None = None,
) -> DataFrame:
    """What if one distribution centre had shipped a whole week's lines five to nine days too late?"""
    history, locations = read_whole_tables(
        spark, source, ["historical", "dim_location"]
    ).values()
    stored = _write_overlay(
        spark,
        source,
        output_dir,
        overlays.late_week(history, locations, as_of, seed, dc=dc),
    )["historical"]
    return stored.select(
        "line_id",
        "changed",
        "plnt_cd",
        "cust_req_delv_dt",
        "fst_actl_ship_dt",
        "late_fl_mad_ind",
    )


def incident_check_report(
    spark: SparkSession,
    source: Source,
    output_dir: PathLike | None = None,
    *,
    as_of: date = AS_OF,
    seed: int = SEED,
    plant: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Write ``incident_checks``: the seven checks for the five incidents, each with its measured value and threshold.

    By default, the incidents are first injected into a copy of the source. With ``plant=False``, the source is checked
    as is and must contain an ``incidents`` log. In both cases, all targets and dates are read from the stored log.
    """
    source = pin_source(spark, source)
    folder = resolve_output_folder(spark, source, output_dir, "incidents")
    if plant:
        table_names = [
            "dim_product",
            "dim_location",
            "shipments",
            "historical",
            "allocation",
            "vulnerability",
        ]
        modified_tables, incidents = overlays.apply_all_overlays(
            read_whole_tables(spark, source, table_names), as_of, seed
        )
        write_with_incidents(
            spark,
            match_source_partitioning(spark, source, modified_tables),
            incidents,
            folder,
        )
    check_results = checks.check_recorded_incidents(spark, folder if plant else source)
    outcomes, failures = store_outcomes(check_results, folder, "incident_checks")
    report_failures(failures, strict)
    return outcomes


def apply_incident_overlays(
    spark: SparkSession,
    source: Source,
    output_dir: PathLike | None = None,
    *,
    as_of: date = AS_OF,
    seed: int = SEED,
    strict: bool = False,
) -> DataFrame:
    """Inject all five incidents in order, write the four modified tables, and check that each incident is detected.

    Returns one row per incident. ``detected`` is null if the incident matched no rows. The seven underlying checks
    are written to ``incident_checks``.
    """
    folder = resolve_output_folder(spark, source, output_dir, "incidents")
    outcomes = incident_check_report(
        spark, source, folder, as_of=as_of, seed=seed, strict=strict
    )
    detections = outcomes.groupBy("incident").agg(expr("bool_and(passed) AS detected"))
    (incident_log,) = discover_tables(spark, folder, [LOG_TABLE]).values()
    return incident_log.select("incident", "applied", "target", "rows_changed").join(
        detections, "incident", "left"
    )


def check_fill_drops(spark: SparkSession, source: Source) -> DataFrame:
    """Check each site and month for a fill rate well below the overall rate, and whether allocation caused it."""
    monthly_results = checks.detect_fill_drops(
        read_history(spark, source), trunc_to_month("fst_plan_gi_dt")
    )
    return monthly_results.withColumnRenamed("period", "month")


def check_block_spikes(spark: SparkSession, source: Source) -> DataFrame:
    """Check, per banner and delivery block, whether the block affects most of the banner's open lines."""
    return checks.detect_block_spikes(read_open_lines(spark, source))


def check_status_escalations(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether each material escalated from yellow in the previous risk report to red in the latest."""
    report = read_table(spark, source, "vulnerability")
    return checks.detect_status_escalations(report, last_two_reports_period(report))


def check_over_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Check each product family and customer group for allocation consumption above 90% in every run."""
    return checks.detect_over_allocations(read_table(spark, source, "allocation"))


def check_late_weeks(spark: SparkSession, source: Source) -> DataFrame:
    """Check each site and week for an on-time rate well below the overall rate."""
    weekly_results = checks.detect_late_periods(
        read_history(spark, source), trunc_to_week("fst_plan_gi_dt")
    )
    return weekly_results.withColumnRenamed("period", "week")
