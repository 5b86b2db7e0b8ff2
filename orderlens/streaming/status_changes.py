"""Streaming alerts for materials whose status changes from yellow to red between consecutive weekly risk reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from orderlens.functions.risk_bands import is_red, is_yellow
from orderlens.operators.risk_trends import filter_assessed_rows
from orderlens.sources.file_streams import FILES_PER_BATCH, read_stream
from orderlens.sources.folders import PathLike, join
from orderlens.sources.incremental import InsertOnlyTable
from orderlens.sources.tables import resolve_output_folder
from orderlens.streaming.runner import start

_KEY = ["material", "week_start_date"]
_SCHEMA = "material string, week_start_date date, latest_status string, prior_score double, latest_score double"


def open_status_changes_table(spark: SparkSession, folder: PathLike) -> InsertOnlyTable:
    return InsertOnlyTable(
        spark,
        join(folder, "status_changes"),
        _SCHEMA,
        _KEY,
        period=col("week_start_date"),
    )


def start_status_changes(
    report_df: DataFrame, folder: PathLike, every: str | None = None
) -> StreamingQuery:
    """Start a query that inserts an alert for each yellow-to-red transition.

    Yellow rows are shifted forward one week to share a grouping key with the next week's red row, so transitions
    are detected regardless of arrival order.
    """
    candidates_df = (
        filter_assessed_rows(report_df)
        .filter(is_yellow() | is_red())
        .withColumn("is_red", is_red())
    )
    candidates_df = candidates_df.withColumn(
        "week_start_date", expr("date_add(week_start_date, if(is_red, 0, 7))")
    )
    pairs_df = candidates_df.groupBy(*_KEY).agg(
        expr("max(if(is_red, status, NULL)) AS latest_status"),
        expr("max(if(is_red, NULL, backorder_risk_score)) AS prior_score"),
        expr("max(if(is_red, backorder_risk_score, NULL)) AS latest_score"),
        expr("min(is_red) < max(is_red) AS has_both"),
    )
    alerts_table = open_status_changes_table(report_df.sparkSession, folder)
    return start(
        pairs_df.filter("has_both"),
        alerts_table.insert,
        folder,
        "status_changes",
        every,
    )


def stream_status_changes(
    spark: SparkSession,
    data_dir: PathLike,
    output_dir: PathLike | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Process all available risk reports and return each yellow-to-red transition once, with both weeks' scores."""
    folder = resolve_output_folder(spark, data_dir, output_dir, "status_changes")
    stream_df = read_stream(spark, data_dir, "vulnerability", files_per_batch, folder)
    start_status_changes(stream_df, folder).awaitTermination()
    return open_status_changes_table(spark, folder).read()
