"""Read corpus tables and build size-bounded samples for training classifiers."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, least, lit, octet_length, xxhash64

from orderlens.sources.folders import PathLike
from orderlens.sources.tables import table_path


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition a small table with few files across all cores. Tables with enough parallelism are unchanged."""
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    split_bytes = spark._jconf.filesMaxPartitionBytes()
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    needs_repartition = (
        estimated_bytes < num_cores * split_bytes
        and 0 < len(df.inputFiles()) < num_cores
    )
    return df.repartition(num_cores) if needs_repartition else df


def read_corpus_table(spark: SparkSession, folder: PathLike, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def bounded_sample(
    docs: DataFrame, eligible: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample rows from ``eligible`` by a hash of ``doc_id`` and join each to its full ``text``.

    Rows are selected until the sample reaches ``max_rows`` or its texts reach ``max_bytes``. No text is excluded for
    its length, and each counts for at most a tenth of the byte budget, so one very large text cannot exhaust it. The
    sample can therefore exceed ``max_bytes`` by at most ten texts.

    Only ids and lengths are ranked and broadcast, so no text outside the sample is shuffled. Rows are deduplicated,
    and the minimum text is kept when an id has several; both happen map-side. The output order is deterministic.
    """
    sort_keys = [xxhash64("doc_id"), *eligible.columns]
    distinct_eligible = eligible.filter("doc_id IS NOT NULL").distinct()
    # Only the lowest hashes can be selected. Without this filter, every task would send max_rows ids to the final sort.
    sample_fraction = (2 * max_rows + 100) / max(distinct_eligible.count(), 1)
    candidates = (
        distinct_eligible.filter(xxhash64("doc_id") / 2.0**64 + 0.5 <= sample_fraction)
        .orderBy(*sort_keys)
        .limit(max_rows)
    )
    texts = docs.selectExpr("doc_id", "coalesce(text, '') AS text")
    capped_bytes = least(
        F.max(octet_length("text")), lit(math.ceil(max_bytes / 10))
    ).alias("charge")
    candidate_sizes = (
        texts.join(broadcast(candidates), "doc_id")
        .groupBy(*eligible.columns)
        .agg(capped_bytes)
    )
    cumulative_window = Window.orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    within_budget = candidate_sizes.withColumn(
        "charge", F.sum("charge").over(cumulative_window)
    ).filter(col("charge") <= max_bytes)
    sample = (
        texts.join(broadcast(within_budget), "doc_id")
        .groupBy(*eligible.columns)
        .agg(F.min("text").alias("text"))
    )
    return sample.coalesce(1).sortWithinPartitions(*sort_keys)
