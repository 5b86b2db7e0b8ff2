"""Sorting, ranking and running totals that stay parallel on skewed keys."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    col,
    expr,
    lead,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from orderlens.operators.lookups import Measured, materialize_with_metrics
from orderlens.session import slice_count


def ascending(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last, the convention for all reports."""
    return [asc_nulls_last(column) for column in columns]


def ordered(df: DataFrame, *order: Column | str, limit: int | None = None) -> DataFrame:
    """Sort a report, or take its top ``limit`` rows without a full sort. Column names sort ascending."""
    df = df.orderBy(
        *(asc_nulls_last(key) if isinstance(key, str) else key for key in order)
    )
    return df if limit is None else df.limit(limit)


def top_n(df: DataFrame, *order: Column | str, limit: int | None) -> DataFrame:
    """Return the top ``limit`` rows. Without a limit, return all rows unsorted, as a full sort is too expensive."""
    return df if limit is None else ordered(df, *order, limit=limit)


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit map-side, so a skewed group shuffles only ``n`` rows per task.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.filter(f"`{rank_col}` <= {n}")


def range_bucket_id(df: DataFrame, key: str) -> Column:
    """Return a bucket ID that increases with the unique column ``key``, splitting rows into ranges of similar size.

    The range boundaries are the keys with the smallest hashes, which gives a bounded, deterministic sample.
    """
    sample = (
        df.select(key)
        .orderBy(xxhash64(key), key)
        .limit(slice_count(df.sparkSession))
        .collect()
    )
    if not sample:
        return lit(0)
    boundaries = lit(sorted(row[0] for row in sample))
    strides = lit([1 << power for power in reversed(range(len(sample).bit_length()))])

    def bisect(index: Column, stride: Column) -> Column:
        next_index = index + stride
        return when(
            try_element_at(boundaries, next_index) <= col(key), next_index
        ).otherwise(index)

    return aggregate(strides, lit(0), bisect)


def add_running_total(
    df: DataFrame,
    value_col: str,
    name: str,
    *,
    by: Sequence[str],
    blocks: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add an inclusive running total of ``value_col`` within each group, sorted by ``blocks``, then ``order``.

    A window over the whole group would sort a skewed group in one task. Instead, each block is summed independently
    and offset by the total of the preceding blocks, so the group-level window sees only one row per block.
    """
    df = df.withColumn("block", struct(*by, *blocks))
    offset_window = (
        Window.partitionBy(*(f"block.{column}" for column in by))
        .orderBy(*ascending(*(f"block.{column}" for column in blocks)))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        df.groupBy("block")
        .agg(F.sum(value_col).alias("block_total"))
        .select(
            "block",
            zeroifnull(F.sum("block_total").over(offset_window)).alias("block_start"),
        )
    )
    block_window = (
        Window.partitionBy("block")
        .orderBy(*ascending(*order))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals_df = df.join(offsets, "block").withColumn(
        name, col("block_start") + F.sum(value_col).over(block_window)
    )
    return totals_df.drop("block", "block_start")


def assign_sequential_ids(df: DataFrame, key: str, name: str = "position") -> Measured:
    """Materialize the rows with consecutive IDs from 0, in an order that depends only on the unique ``key``.

    Runs a single action: each hash bucket is numbered independently, and its size is collected during materialization.
    """
    bucket_bits = slice_count(df.sparkSession).bit_length() - 1
    key_hash = shiftrightunsigned(xxhash64(key), 1)
    bucketed_df = df.withColumn(
        "slice", shiftrightunsigned(key_hash, 63 - bucket_bits).cast("int")
    )
    window = Window.partitionBy("slice").orderBy(key_hash, key)
    position_cols = {
        "in_slice": row_number().over(window),
        "ends_slice": lead("slice").over(window).isNull(),
    }
    bucket_ends = expr("collect_list(if(ends_slice, array(slice, in_slice), NULL))")
    materialized, metrics = materialize_with_metrics(
        bucketed_df.withColumns(position_cols), ends=bucket_ends
    )
    bucket_sizes = dict(metrics["ends"])
    offsets = accumulate(
        (bucket_sizes.get(index, 0) for index in range((1 << bucket_bits) - 1)),
        initial=0,
    )
    position = expr(
        f"array({', '.join(f'{offset - 1}L' for offset in offsets)})[slice] + in_slice"
    )
    return materialized.with_number(name, position).without("slice", *position_cols)
