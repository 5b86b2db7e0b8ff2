"""Streaming alerts for product families and customer groups that have used over 90% of their monthly allocation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from orderlens.functions.dates import trunc_to_month
from orderlens.functions.numeric import percent
from orderlens.operators.allocation import ALERT_PCT_CONSUMED
from orderlens.sources.file_streams import FILES_PER_BATCH, read_stream
from orderlens.sources.folders import PathLike, join
from orderlens.sources.incremental import REMOVED, KeyedTable
from orderlens.sources.tables import resolve_output_folder
from orderlens.streaming.runner import start

_KEY = ["parent_code", "customer_group", "month"]
_SCHEMA = (
    "parent_code string, customer_group string, month date, runs bigint, ordered_qty double,"
    " allocated_qty double, pct_consumed double"
)


def open_allocation_alerts_table(spark: SparkSession, folder: PathLike) -> KeyedTable:
    return KeyedTable(spark, join(folder, "allocation_alerts"), _SCHEMA, _KEY)


def _sum_over_runs(qty_col: str) -> Column:
    return expr(
        f"aggregate(seen, 0D, (total, run) -> total + coalesce(run.{qty_col}, 0)) AS {qty_col}"
    )


def start_allocation_alerts(
    allocation_df: DataFrame, folder: PathLike, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start the alerts query. State holds the set of each month's twice-daily runs, so duplicates have no effect."""
    distinct_runs = expr(
        "sort_array(collect_set(struct(calendar_dt, period, ordered_qty, allocated_qty))) AS seen"
    )
    monthly_df = (
        allocation_df.withColumn("month", trunc_to_month("calendar_dt"))
        .groupBy(*_KEY)
        .agg(distinct_runs)
    )
    totals_df = monthly_df.select(
        *_KEY,
        expr("size(seen) AS runs"),
        _sum_over_runs("ordered_qty"),
        _sum_over_runs("allocated_qty"),
    )
    exceeds_threshold = expr(
        f"allocated_qty > 0 AND 100 * ordered_qty > {ALERT_PCT_CONSUMED} * allocated_qty"
    )
    changes_df = totals_df.withColumns(
        {
            "pct_consumed": percent("ordered_qty", "allocated_qty"),
            REMOVED: ~exceeds_threshold,
        }
    )
    alerts_table = open_allocation_alerts_table(allocation_df.sparkSession, folder)
    return start(
        changes_df, alerts_table.upsert, folder, "allocation_alerts", trigger_interval
    )


def stream_allocation_alerts(
    spark: SparkSession,
    data_dir: PathLike,
    output_dir: PathLike | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Process all available runs and return active alerts. An alert clears if monthly usage drops to 90% or less."""
    folder = resolve_output_folder(spark, data_dir, output_dir, "allocation_alerts")
    allocation_df = read_stream(spark, data_dir, "allocation", files_per_batch, folder)
    start_allocation_alerts(allocation_df, folder).awaitTermination()
    return open_allocation_alerts_table(spark, folder).read()
