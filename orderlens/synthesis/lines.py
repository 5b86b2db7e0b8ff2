"""Shared helpers for generating synthetic open orders and delivery history."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from orderlens.functions.dates import Period, week_start_date
from orderlens.functions.draws import RandomColumns
from orderlens.operators.grids import DateBuckets, repartition_by_date
from orderlens.session import parallelism
from orderlens.synthesis.populations import Catalog

# Writes partitioned by month sort full rows (about 1 KB each) in each task. Size tasks so the sort does not spill.
LINES_PER_TASK = 400_000
MAX_CUT_PROBABILITY = 0.9

_PARTITION_COUNT_UPPER_BOUND = 2**30


def task_count(spark: SparkSession, num_lines: int) -> int:
    return max(parallelism(spark), math.ceil(num_lines / LINES_PER_TASK))


def repartition_by_order_date(
    lines_df: DataFrame, num_lines: int, period: Period
) -> DataFrame:
    """Repartition lines so that each partition covers one contiguous range of order dates within ``period``."""
    return repartition_by_date(
        lines_df,
        "order_date",
        period,
        "line_id",
        tasks=task_count(lines_df.sparkSession, num_lines),
    )


def generate_base_lines(
    catalog: Catalog,
    num_lines: int,
    period: Period,
    rng: RandomColumns,
    by_date: bool = False,
) -> DataFrame:
    """Generate ``num_lines`` lines with a 1-based ``line_id``, product, ship-to, site, order date and request offset.

    With ``by_date``, each partition covers one range of order dates. This reuses the catalog's last shuffle. If all
    dimensions are broadcast, the narrow rows are repartitioned before the remaining columns are added.
    """
    if num_lines and not all(population.size for population in catalog):
        raise ValueError(
            "order lines need at least one product, one customer and one distribution centre"
        )
    spark = catalog.products.members.rows.sparkSession
    num_partitions = task_count(spark, num_lines)
    lines_df = spark.range(1, num_lines + 1, numPartitions=num_partitions).toDF(
        "line_id"
    )
    order_date = rng.day("order_date", period.start, period.end)
    lines_df = lines_df.withColumn("order_date", order_date)
    if by_date and catalog.is_broadcast:
        lines_df = repartition_by_order_date(lines_df, num_lines, period)
    date_buckets = (
        DateBuckets(Period(week_start_date(period.start), period.end), num_partitions)
        if by_date
        else None
    )
    # Recompute the order date after the joins so that it can be pruned from the catalog's shuffles.
    date_cols = {
        "order_date": order_date,
        "request_offset_days": rng.integer("request", -3, 4).cast("int"),
    }
    return catalog.draw_for(lines_df, rng, num_partitions, date_buckets).withColumns(
        date_cols
    )


def split_codegen_stage(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without changing the rows or their partitions.

    Spark fuses all the random expressions of a wide table into one method, and the JVM does not JIT-compile methods
    above 8,000 bytes, which makes them several times slower. Coalescing to more partitions than exist only ends the
    codegen stage.
    """
    return df.coalesce(_PARTITION_COUNT_UPPER_BOUND)


def draw_cut(rng: RandomColumns, base_rate: float) -> Column:
    """Sample whether a line is cut.

    The probability scales from 0.5 to 1.5 times ``base_rate`` as ``risk_index`` goes from 0 to 1, and is capped at
    ``MAX_CUT_PROBABILITY``.
    """
    return rng.chance(
        "cut",
        expr(f"least({base_rate}D * (0.5D + risk_index), {MAX_CUT_PROBABILITY}D)"),
    )
