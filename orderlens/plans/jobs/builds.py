"""Jobs that build the six fact tables from the raw feeds, individually or as a complete dataset."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from orderlens.defaults import AS_OF
from orderlens.operators.allocation import ROW_KEY, planning_window, replan_allocation
from orderlens.operators.dimensions import resolve_stock_sites
from orderlens.operators.history import order_history
from orderlens.operators.inventory import (
    atp_snapshot,
    inbound_schedule,
    build_stock_points,
    with_site_stock,
)
from orderlens.operators.order_book import open_order_book
from orderlens.operators.risk import risk_by_report_week, to_risk_report_schema
from orderlens.quality.report import report_failures, store_outcomes
from orderlens.quality.suites import write_and_check
from orderlens.session import run_concurrently
from orderlens.sources.folders import PathLike
from orderlens.sources.layouts import DIMENSION_TABLES
from orderlens.sources.manifests import new_version
from orderlens.sources.months import with_month_partitioning
from orderlens.sources.tables import (
    Source,
    Tables,
    resolve_output_folder,
    pin_source,
    read_ratings,
    read_table,
    read_tables,
    read_whole_tables,
    create_small_df,
    write_table,
)


def _build_order_book(
    spark: SparkSession,
    source: Source,
    as_of: date,
    sites: Sequence[str] | None,
    with_stock: bool = True,
) -> DataFrame:
    source = pin_source(spark, source)
    feed, products, customers = read_tables(
        spark, source, ["order_feed", "dim_product", "dim_customer"]
    ).values()
    if with_stock:
        sites = resolve_stock_sites(read_table(spark, source, "dim_location"), sites)
        products = with_site_stock(
            products, read_table(spark, source, "stock_lots"), sites
        )
    return open_order_book(feed, products, customers, as_of)


def _build_history(spark: SparkSession, source: Source) -> DataFrame:
    source = pin_source(spark, source)
    tables = read_tables(spark, source, ["order_feed", *DIMENSION_TABLES])
    return with_month_partitioning(
        order_history(*tables.values(), read_ratings(spark, source))
    )


def _build_allocation(spark: SparkSession, source: Source, as_of: date) -> DataFrame:
    source = pin_source(spark, source)
    tables = read_tables(spark, source, ["allocation", "dim_product", "dim_customer"])
    return replan_allocation(
        *tables.values(), read_ratings(spark, source), planning_window(as_of)
    )


def _build_risk_report(spark: SparkSession, source: Source, as_of: date) -> DataFrame:
    source = pin_source(spark, source)
    weekly_risk = risk_by_report_week(
        read_table(spark, source, "dim_product"), read_ratings(spark, source), as_of
    )
    score = expr("rint(1000 * least(greatest(risk_index, 0), 1)) / 10")
    return to_risk_report_schema(weekly_risk.withColumn("backorder_risk_score", score))


def _build_stock_table(
    spark: SparkSession, source: Source, as_of: date, build: Callable[..., DataFrame]
) -> DataFrame:
    source = pin_source(spark, source)
    products, locations, lots = read_tables(
        spark, source, ["dim_product", "dim_location", "stock_lots"]
    ).values()
    return build(
        build_stock_points(products, locations, read_ratings(spark, source)),
        lots,
        as_of,
    )


def build_all_tables(
    spark: SparkSession, as_of: date, source: Source, sites: Sequence[str] | None = None
) -> Tables:
    """Return all nine tables for ``as_of``, ready to write: six facts built from the feeds and unchanged dimensions."""
    source = pin_source(spark, source)
    builders = {
        "historical": partial(_build_history, spark, source),
        "shipments": partial(_build_order_book, spark, source, as_of, sites),
        "allocation": partial(_build_allocation, spark, source, as_of),
        "vulnerability": partial(_build_risk_report, spark, source, as_of),
        "atp_snapshot": partial(_build_stock_table, spark, source, as_of, atp_snapshot),
        "inbound_schedule": partial(
            _build_stock_table, spark, source, as_of, inbound_schedule
        ),
    }
    return run_concurrently(spark, builders) | read_whole_tables(
        spark, source, DIMENSION_TABLES
    )


def _write_output(
    df: DataFrame, source: Source, output_dir: PathLike | None, name: str
) -> DataFrame:
    return write_table(
        df, resolve_output_folder(df.sparkSession, source, output_dir, name), name
    )


def build_open_order_book(
    spark: SparkSession,
    source: Source,
    output_dir: PathLike | None = None,
    *,
    as_of: date = AS_OF,
    with_stock: bool = False,
    sites: Sequence[str] | None = None,
) -> DataFrame:
    """Write ``shipments``: the feed's open lines, scheduled, confirmed in whole cases and valued at list price.

    ``with_stock`` adds stock columns from the warehouse lots for ``sites`` (default: all distribution centres).
    """
    return _write_output(
        _build_order_book(spark, source, as_of, sites, with_stock),
        source,
        output_dir,
        "shipments",
    ).select(
        "line_id",
        "material",
        "key_cust_num",
        "mad_date",
        "gi_date",
        "req_dlv_dt",
        "order_quantity",
        "confirmed_qty",
        "unit_unconfirmed",
        "gts_order",
        "gts_confirmed",
        "gts_unconfirmed",
        "ufr",
    )


def build_order_history(
    spark: SparkSession, source: Source, output_dir: PathLike | None = None
) -> DataFrame:
    """Write ``historical``: every feed line with planned dates based on lane and risk, a late flag and its outcome."""
    return _write_output(
        _build_history(spark, source), source, output_dir, "historical"
    ).select(
        "line_id",
        "material",
        "fst_plan_gi_dt",
        "fst_delv_crt_dt",
        "cust_req_delv_dt",
        "fst_actl_ship_dt",
        "late_fl_mad_ind",
        "outcome",
        "reason_cd",
        "delv_qty",
        "cut_qty",
        "ordr_val",
        "delv_val",
    )


def build_allocation_snapshot(
    spark: SparkSession,
    source: Source,
    output_dir: PathLike | None = None,
    *,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write ``allocation``: 90 days of runs per product family and customer group, with risk-based headroom."""
    stored = _write_output(
        _build_allocation(spark, source, as_of), source, output_dir, "allocation"
    )
    return stored.select(
        *ROW_KEY,
        "alloc_status",
        "parent_risk",
        "ordered_qty",
        "allocated_qty",
        "remaining_qty",
        "pct_consumed",
    )


def build_vulnerability_report(
    spark: SparkSession,
    source: Source,
    output_dir: PathLike | None = None,
    *,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write ``vulnerability``: 104 rated and 13 projected weeks per material, with a 0-100 risk score and tier."""
    stored = _write_output(
        _build_risk_report(spark, source, as_of), source, output_dir, "vulnerability"
    )
    return stored.select(
        "material",
        "week_start_date",
        "report_week",
        "horizon_offset",
        "risk_index",
        "risk_tier",
        "status",
        "calweek",
    )


def build_atp_snapshot(
    spark: SparkSession,
    source: Source,
    output_dir: PathLike | None = None,
    *,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write ``atp_snapshot``: one figure per material and distribution centre, damped by current supply risk."""
    return _write_output(
        _build_stock_table(spark, source, as_of, atp_snapshot),
        source,
        output_dir,
        "atp_snapshot",
    )


def build_inbound_schedule(
    spark: SparkSession,
    source: Source,
    output_dir: PathLike | None = None,
    *,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write ``inbound_schedule``: 14 weeks of receipts per material and distribution centre, damped likewise."""
    return _write_output(
        _build_stock_table(spark, source, as_of, inbound_schedule),
        source,
        output_dir,
        "inbound_schedule",
    )


def refresh_dataset(
    spark: SparkSession,
    source: Source,
    output_dir: PathLike | None = None,
    *,
    as_of: date = AS_OF,
    sites: Sequence[str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild all six fact tables, write them with the dimensions, and run all structural checks on the result.

    Returns each table's ``row_count`` and, for the order tables, the number of lines with an unknown product. A table
    has ``passed`` if it is non-empty and has no such lines. All check results are written to ``check_results``.
    The order book has stock columns for ``sites`` (default: all distribution centres).

    All ten tables are published atomically as a new version, even if checks fail. Until the commit, or if the job is
    interrupted, readers see the complete previous version.
    """
    folder = resolve_output_folder(spark, source, output_dir, "dataset")
    with new_version(spark, folder) as staging_dir:
        tables = build_all_tables(spark, as_of, source, sites)
        write_result = write_and_check(tables, partial(write_table, folder=staging_dir))
        outcomes, failures = store_outcomes(write_result.outcomes, staging_dir)
    report_failures(failures, strict)

    material_checks = outcomes.filter(
        "check_name = 'material_known' AND table_name IN ('historical', 'shipments')"
    )
    return (
        create_small_df(
            spark,
            write_result.row_counts.items(),
            "table_name string, row_count bigint",
        )
        .join(
            material_checks.selectExpr("table_name", "violations AS unknown_products"),
            "table_name",
            "left",
        )
        .fillna({"unknown_products": 0})
        .withColumn("passed", expr("row_count > 0 AND unknown_products = 0"))
    )
