"""Keeping the delivery history in one folder per month of the planned goods issue, like ``stored_month=202608``.

A reader of a period neither lists nor opens the files of other months. The month is no column of the table: it is
added just before a write, and every reader takes it off again.
"""

import re
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from orderlens.functions.dates import Period
from orderlens.session import parallelism
from orderlens.sources.folders import Folder, join

PLAN_DATE = "fst_plan_gi_dt"
MONTH = "stored_month"

# A single task can easily sort this many rows if they all fall in the same month.
SMALL_HISTORY_THRESHOLD = 100_000


def repartition_by_month(
    df: DataFrame, source_df: DataFrame | None = None
) -> DataFrame:
    """Repartition by month and sort within partitions by plan date, so each month is written as a few large files.

    Adaptive query execution splits skewed months, including the null month, and coalesces small ones. If ``source_df``
    (by default ``df``) is small, that would leave one task writing every month's file sequentially, so whole months
    are assigned to partitions round-robin instead. The row count is checked as well as the size in bytes, because a
    single file split can hold millions of rows.
    """
    spark = df.sparkSession
    with_month_df = with_month_partitioning(df)
    stats_df = df if source_df is None else source_df
    size_in_bytes = int(
        str(stats_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    if (
        size_in_bytes < spark._jconf.filesMaxPartitionBytes()
        and stats_df.count() <= SMALL_HISTORY_THRESHOLD
    ):
        repartitioned_df = with_month_df.repartitionById(
            parallelism(spark), expr(f"12 * year({PLAN_DATE}) + month({PLAN_DATE})")
        )
    else:
        repartitioned_df = with_month_df.hint("rebalance", MONTH)
    return repartitioned_df.drop(MONTH).sortWithinPartitions(PLAN_DATE)


def with_month_partitioning(history_df: DataFrame) -> DataFrame:
    """Add the month column that enables partitioned writes. Each task writes a file for every month it holds."""
    return history_df.withColumn(
        MONTH, expr(f"100 * year({PLAN_DATE}) + month({PLAN_DATE})")
    )


def list_month_partitions(spark: SparkSession, table_path: str) -> list[str]:
    """Return a table's month partition folder names, or an empty list if it is not partitioned by month."""
    return Folder(spark, table_path).names(f"{MONTH}=*")


def _month_bounds(period: Period) -> tuple[int, int]:
    """Return the first and last months that overlap a period, as YYYYMM integers."""
    first_month, last_month = (
        100 * day.year + day.month for day in (period.start, period.end or date.max)
    )
    return first_month, last_month


def get_period_paths(spark: SparkSession, table_path: str, period: Period) -> list[str]:
    """Return the paths of the month partitions that overlap a period, or the table path if it has no partitions."""
    if not (partition_names := list_month_partitions(spark, table_path)):
        return [table_path]
    first_month, last_month = _month_bounds(period)
    matches = filter(
        None, (re.fullmatch(rf"{MONTH}=(\d+)", name) for name in partition_names)
    )
    return [
        join(table_path, match[0])
        for match in matches
        if first_month <= int(match[1]) <= last_month
    ]


class MonthPartitionedTables(dict[str, DataFrame]):
    """DataFrames by table name. ``partitioned`` holds variants that keep the catalog's month column for pruning."""

    def __init__(
        self, tables: Mapping[str, DataFrame], partitioned: Mapping[str, DataFrame]
    ):
        super().__init__(tables)
        self._opened = dict(tables)
        self._partitioned = partitioned

    def months_of(self, name: str, period: Period) -> DataFrame:
        """Prune a table to the months that overlap a period. Unpartitioned or replaced tables are returned in full."""
        if name not in self._partitioned or self[name] is not self._opened[name]:
            return self[name]
        return (
            self._partitioned[name]
            .filter(col(MONTH).between(*_month_bounds(period)))
            .drop(MONTH)
        )
