"""Build dense grids, such as material by site by week, by exploding rows within their partitions."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    expr,
    floor,
    lit,
    map_filter,
    pmod,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DateType, MapType

from orderlens.functions.arrays import inclusive_range
from orderlens.functions.dates import Period
from orderlens.operators.lookups import broadcast_if_small
from orderlens.operators.ranking import assign_sequential_ids
from orderlens.session import parallelism

MAX_INLINE_VALUES = 1_000

# Rows are replicated once per date bucket, so the count is capped. Extra parallelism adds partitions per bucket.
MAX_DATE_BUCKETS = 12


def repartition_for_fanout(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition to full parallelism before a fan-out, which Spark cannot account for when sizing partitions."""
    # Use a hash: with the raw key, Spark would skip this shuffle after a join on it and coalesce the small partitions.
    return df.repartition(parallelism(df.sparkSession), xxhash64(*key_cols))


def repartition_by_date(
    df: DataFrame,
    date_col: str,
    period: Period,
    key_col: str,
    days: int = 1,
    tasks: int = 0,
    with_task: bool = False,
) -> DataFrame:
    """Repartition into contiguous date ranges of a closed period, so that date-filtered queries can skip files.

    Dates are ``days`` days apart, and rows with the same date are split across adjacent partitions by ``key_col``.
    Unlike range partitioning, this needs no sampling pass. Rows outside the period go with its first or last date.
    ``with_task`` adds the partition id as ``task``; include it in join or grouping keys to avoid another shuffle.
    """
    tasks = tasks or parallelism(df.sparkSession)
    max_index = (period.end - period.start).days // days
    date_index = f"least(greatest(datediff(`{date_col}`, DATE '{period.start}') DIV {days}, 0), {max(max_index, 0)})"
    partition_id = f"int(({date_index} * {tasks} + pmod(xxhash64(`{key_col}`), {tasks})) DIV {max(max_index, 0) + 1})"
    if with_task:
        return df.withColumn("task", expr(partition_id)).repartitionById(
            tasks, col("task")
        )
    return df.repartitionById(tasks, expr(partition_id))


def for_each_week(df: DataFrame, name: str, period: Period) -> DataFrame:
    """Explode each row into one row per week of a closed period, in seven-day steps from its start date."""
    exploded = df.withColumn(
        name, explode(inclusive_range(0, (period.end - period.start).days // 7))
    )
    return exploded.withColumn(
        name, expr(f"date_add(DATE '{period.start}', 7 * `{name}`)")
    )


class DateBuckets:
    """Split a closed period into buckets of whole weeks, dividing about ``tasks`` partitions among them.

    Replicating a dimension to every bucket lets facts be enriched in partitions that each cover few dates. This
    shuffles far less than ``repartition_by_date`` on the enriched facts, which repeat the dimension columns per row.
    """

    def __init__(self, period: Period, tasks: int):
        num_weeks = max((period.end - period.start).days // 7, 0) + 1
        self._period = period
        self._days = 7 * math.ceil(num_weeks / min(tasks, MAX_DATE_BUCKETS))
        self._count = math.ceil(7 * num_weeks / self._days)
        self._shares = math.ceil(tasks / self._count)

    def number(self, date_col: Column) -> Column:
        """Return the zero-based bucket index of a date in the period."""
        return floor(datediff(date_col, lit(self._period.start)) / self._days)

    def for_each(self, df: DataFrame) -> DataFrame:
        """Replicate each row per bucket (``stretch``), filtering date-keyed maps to that bucket's entries."""
        map_fields = (
            field for field in df.schema if isinstance(field.dataType, MapType)
        )
        filtered_maps = {
            field.name: map_filter(
                field.name, lambda day, _: self.number(day) == col("stretch")
            )
            for field in map_fields
            if field.dataType.keyType == DateType()
        }
        return df.withColumn(
            "stretch", explode(inclusive_range(0, self._count - 1))
        ).withColumns(filtered_maps)

    def deal(self, df: DataFrame, *key_cols: str) -> DataFrame:
        """Repartition by bucket (``stretch``) and key hash, adding the partition id ``task`` for co-partitioned joins."""
        partition_id = col("stretch") * self._shares + pmod(
            xxhash64(*key_cols), self._shares
        )
        return df.withColumn("task", partition_id.cast("int")).repartitionById(
            self._count * self._shares, col("task")
        )

    def for_each_week(self, df: DataFrame, name: str) -> DataFrame:
        """Explode each row into one row per week of its bucket (``stretch``)."""
        start = self._period.start
        weeks = for_each_week(
            df, name, Period(start, start + timedelta(days=self._days - 1))
        )
        week_start = date_add(name, (col("stretch") * self._days).cast("int"))
        return weeks.withColumn(name, week_start).filter(self._period.holds(name))


def cross_join_values(
    df: DataFrame, values_df: DataFrame, inline_limit: int = MAX_INLINE_VALUES
) -> DataFrame:
    """Cross join with a single-column DataFrame of distinct values, such as segments or sites.

    Up to ``inline_limit`` values are inlined in the plan. Larger sets stay distributed and are joined by position.
    """
    (field,) = values_df.schema
    values = [row[0] for row in values_df.limit(inline_limit + 1).collect()]
    if len(values) <= inline_limit:
        return df.withColumn(
            field.name, explode(lit(sorted(values)).cast(ArrayType(field.dataType)))
        )
    indexed_values = assign_sequential_ids(values_df, field.name)
    exploded = df.withColumn(
        "position", explode(inclusive_range(0, indexed_values.size - 1))
    )
    return exploded.join(broadcast_if_small(indexed_values), "position").drop(
        "position"
    )
