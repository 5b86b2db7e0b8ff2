"""Additive measures over the order history, pre-aggregated so that multiple queries can share one scan.

A query sums *tallies* (additive measures) by some grouping keys. It returns the same result from raw order lines,
where ``lines`` is 1, as from a summary grouped by all the keys of a *grain*. A summary's size scales with the
date range and the master data rather than with the number of lines.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, when

from orderlens.functions.dates import Period, covering_period
from orderlens.functions.measures import is_cut, is_late_to_plan, is_on_time
from orderlens.functions.numeric import to_cents
from orderlens.sources.months import PLAN_DATE
from orderlens.sources.tables import Source, read_history
from orderlens.sources.workspace import Stage

# Keys and measures that are not stored in the history table. Null measures are ignored when summing.
_DERIVED_COLUMNS: dict[str, Callable[[], Column]] = {
    "is_cut": is_cut,
    "is_shipped": lambda: expr("fst_actl_ship_dt IS NOT NULL"),
    "lines": lambda: expr("1"),
    "on_time_lines": lambda: is_on_time().eqNullSafe(True).cast("int"),
    "late_lines": lambda: is_late_to_plan().eqNullSafe(True).cast("int"),
    "delay_days": lambda: expr(f"datediff(fst_actl_ship_dt, {PLAN_DATE})"),
    "lines_with_delay": lambda: expr(
        f"int(datediff(fst_actl_ship_dt, {PLAN_DATE}) IS NOT NULL)"
    ),
    "rejected_lines": lambda: expr("int(rjctn_rsn_prim_cd IS NOT NULL)"),
    "ordr_cents": lambda: to_cents("ordr_val"),
    "delv_cents": lambda: to_cents("delv_val"),
}

_SALE_COLUMNS = ("ordr_type_desc", "cancelled_fl")
_REASON_COLUMNS = ("cut_rsn_prim_desc", "cancelled_rsn_desc")


class Grain(NamedTuple):
    """The grouping keys and measures of a summary.

    Unless the keys include the plan date, the summary is only valid for the full period it was built over.
    """

    name: str
    keys: tuple[str, ...]
    tallies: tuple[str, ...]


BY_SITE = Grain(
    "site_tallies",
    (
        PLAN_DATE,
        "plnt_cd",
        "plnt_nm",
        "cust_seg_cd",
        *_SALE_COLUMNS,
        *_REASON_COLUMNS,
        "is_cut",
        "is_shipped",
    ),
    (
        "lines",
        "ordr_qty",
        "delv_qty",
        "cut_qty",
        "on_time_lines",
        "late_lines",
        "delay_days",
        "lines_with_delay",
    ),
)
BY_BANNER = Grain(
    "banner_tallies",
    ("key_cust_nm", "rjctn_rsn_seco_desc", *_SALE_COLUMNS),
    ("lines", "rejected_lines", "ordr_cents", "delv_cents"),
)
BY_MATERIAL = Grain(
    "material_tallies",
    ("material", "matl_desc", *_SALE_COLUMNS),
    ("ordr_qty", "delv_qty"),
)


def _resolve_column(name: str) -> Column:
    return _DERIVED_COLUMNS[name]() if name in _DERIVED_COLUMNS else col(name)


def read_tallies(
    spark: SparkSession, source: Source, grain: Grain, plan_period: Period | None = None
) -> DataFrame:
    """Read the measures for ``plan_period`` from the source's summary, falling back to raw lines if it has none."""
    if isinstance(source, Mapping) and grain.name in source:
        summary = source[grain.name]
        return (
            summary.filter(plan_period.holds(PLAN_DATE))
            if plan_period and PLAN_DATE in grain.keys
            else summary
        )
    derived_cols = {
        name: _resolve_column(name)
        for name in (*grain.keys, *grain.tallies)
        if name in _DERIVED_COLUMNS
    }
    return read_history(spark, source, plan_period).withColumns(derived_cols)


def build_tallies(
    spark: SparkSession,
    source: Source,
    periods: Mapping[Grain, Period | None],
    stage: Stage,
) -> dict[str, DataFrame]:
    """Materialize a summary for each grain over its period in a single scan, as a source for ``read_tallies``.

    A line is counted once for each grain whose period contains it, with keys outside that grain set to null.
    """
    grain_tags = (
        when(period.holds(PLAN_DATE) if period else lit(True), grain.name)
        for grain, period in periods.items()
    )
    lines = read_history(spark, source, covering_period(periods.values()))
    lines = lines.withColumn("grain", explode(array(*grain_tags))).filter(
        "grain IS NOT NULL"
    )

    def mask_unused_key(key: str) -> Column:
        return when(
            col("grain").isin([grain.name for grain in periods if key in grain.keys]),
            _resolve_column(key),
        )

    keys = dict.fromkeys(key for grain in periods for key in grain.keys)
    measures = dict.fromkeys(measure for grain in periods for measure in grain.tallies)
    grouped = lines.groupBy("grain", *(mask_unused_key(key).alias(key) for key in keys))
    staged_df = stage(
        grouped.agg(
            *(F.sum(_resolve_column(measure)).alias(measure) for measure in measures)
        )
    )
    return {
        grain.name: staged_df.filter(col("grain") == grain.name).select(
            *grain.keys, *grain.tallies
        )
        for grain in periods
    }
