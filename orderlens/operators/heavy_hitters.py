"""Detect skewed join keys with a frequent-items sketch (Misra and Gries, 1982).

Exact counts would shuffle one row per key and partition. A sketch has a fixed size regardless of key cardinality,
so one pass over the key columns serves any number of joins and shuffles only the sketches.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id, xxhash64

# With this many counters per slice, counts are overestimated by under a third of a slice and never underestimated.
COUNTERS_PER_SLICE = 8


def heavy_hitters(
    df: DataFrame, join_keys: Sequence[Sequence[str]], num_slices: int
) -> list[dict[int, int]]:
    """For each join key, map values that exceed one slice (``1 / num_slices`` of the rows) to their size in slices.

    A key is a list of columns, and values are identified by their ``xxhash64``, so nulls count too. There are no false
    negatives, but values just below the threshold may be included. Each result has at most ``1.5 * num_slices`` entries.
    """
    num_counters = COUNTERS_PER_SLICE * num_slices
    sketch_cols = [f"sketch_{i}" for i in range(len(join_keys))]
    hashes = (
        xxhash64(*key_cols).alias(name)
        for key_cols, name in zip(join_keys, sketch_cols, strict=True)
    )
    # Merge sketches in two stages so that no single task receives all of them on a large scan.
    merge_group = (spark_partition_id() % math.isqrt(num_counters)).alias("merger")
    sketches = (
        expr(f"approx_top_k_accumulate({name}, {num_counters}) AS {name}")
        for name in sketch_cols
    )
    partial_aggs = (
        df.select(merge_group, *hashes)
        .groupBy("merger")
        .agg(expr("count(*) AS row_count"), *sketches)
    )
    estimates = (
        f"approx_top_k_estimate(approx_top_k_combine({name}, {num_counters}), {num_counters})"
        for name in sketch_cols
    )
    merged = (
        partial_aggs.groupBy(lit("all"))
        .agg(F.sum("row_count"), *map(expr, estimates))
        .collect()
    )
    if not merged:
        return [{} for _ in join_keys]
    ((_, total, *top_k_by_key),) = merged
    return [
        {
            item: -(-count * num_slices // total)
            for item, count in top_k
            if count * num_slices > total
        }
        for top_k in top_k_by_key
    ]
