"""Precomputed material and customer summaries for lookup by schedulers and services."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderlens.defaults import AS_OF
from orderlens.functions.dates import Period, week_start_date, recent_days
from orderlens.functions.measures import is_cut
from orderlens.operators.briefs import material_briefs, shortfalls_by_cause
from orderlens.operators.filters import among
from orderlens.sources.folders import PathLike
from orderlens.sources.layouts import FACT_TABLES
from orderlens.sources.tables import (
    Source,
    resolve_output_folder,
    pin_source,
    read_history,
    read_table,
    read_tables,
    write_table,
    write_tables,
)

RECENT_CUT_DAYS = 7

_CUT_LINE_COLUMNS = (
    "line_id",
    "fst_plan_gi_dt",
    "plnt_cd",
    "key_cust_num",
    "ordr_qty",
    "cut_qty",
    "cut_rsn_prim_desc",
)


def build_material_briefs(
    spark: SparkSession,
    source: Source,
    output_dir: PathLike | None = None,
    *,
    as_of: date = AS_OF,
    materials: Sequence[str] | None = None,
) -> DataFrame:
    """Write ``material_briefs``: stock, receipts, open orders, recent cuts, allocation and risk for each material.

    Each stored brief also lists stock by site and receipts by site and week. The past week's cut lines are written
    separately to ``material_cut_lines``, since a high-volume material has too many to nest in one row.
    """
    source = pin_source(spark, source)
    products = among(read_table(spark, source, "dim_product"), material=materials)
    facts = read_tables(
        spark, source, [name for name in FACT_TABLES if name != "historical"]
    )
    recent_cuts = read_history(
        spark, source, recent_days(as_of, RECENT_CUT_DAYS)
    ).filter(is_cut())
    cut_lines = among(recent_cuts, material=materials).select(
        "material", *_CUT_LINE_COLUMNS
    )
    tables = {
        "material_briefs": material_briefs(products, facts, cut_lines),
        "material_cut_lines": cut_lines.join(products, "material", "left_semi"),
    }
    sorted_tables = {
        name: df.sortWithinPartitions("material") for name, df in tables.items()
    }
    stored = write_tables(
        spark,
        sorted_tables,
        resolve_output_folder(spark, source, output_dir, "material_briefs"),
    )
    return stored["material_briefs"].select(
        "material",
        "atp_cases",
        "inbound_cases",
        "open_lines",
        "short_lines",
        "cut_cases",
        "main_cut_reason",
        "on_allocation",
        "status",
        "first_red_week",
    )


def customer_shortfall_trace(
    spark: SparkSession,
    source: Source,
    output_dir: PathLike | None = None,
    *,
    banners: Sequence[str] | None = None,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Write ``customer_shortfalls``: weekly shortfalls by cause for each banner and product family.

    Cut cases are broken down into rejection, allocation and other causes, along with how much of the family's
    allocation the banner's segment had consumed. ``since`` and ``until`` are expanded to full weeks.
    """
    source = pin_source(spark, source)
    end_date = until and week_start_date(until) + timedelta(days=6)
    period = since and Period(week_start_date(since), end_date)

    def filter_date_range(df: DataFrame, date_column: str) -> DataFrame:
        df = df.filter(period.holds(date_column)) if since else df
        return df.filter(col(date_column) <= end_date) if until else df

    products, allocation = read_tables(
        spark, source, ["dim_product", "allocation"]
    ).values()
    lines = filter_date_range(
        among(read_history(spark, source, period), key_cust_num=banners),
        "fst_plan_gi_dt",
    )
    shortfalls = shortfalls_by_cause(
        lines, products, filter_date_range(allocation, "calendar_dt")
    )
    return write_table(
        shortfalls,
        resolve_output_folder(spark, source, output_dir, "customer_shortfalls"),
        "customer_shortfalls",
    )
