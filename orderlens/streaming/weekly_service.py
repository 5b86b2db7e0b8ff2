"""Streaming job that maintains weekly fill and on-time rates per site from the delivery history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull
from pyspark.sql.streaming import StreamingQuery

from orderlens.functions.dates import trunc_to_week
from orderlens.functions.measures import (
    is_fill_rate_eligible,
    on_time_rate,
    realised_unit_fill,
)
from orderlens.sources.file_streams import FILES_PER_BATCH, read_stream
from orderlens.sources.folders import PathLike, join
from orderlens.sources.incremental import KeyedTable
from orderlens.sources.tables import resolve_output_folder
from orderlens.streaming.runner import start

_SCHEMA = "plnt_cd string, week date, lines bigint, unit_fill_rate_pct double, on_time_rate_pct double"


def open_weekly_service_table(spark: SparkSession, folder: PathLike) -> KeyedTable:
    return KeyedTable(
        spark, join(folder, "dc_weekly_service"), _SCHEMA, ["plnt_cd", "week"]
    )


def start_weekly_service(
    history_df: DataFrame, folder: PathLike, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts service metrics per site and week.

    The streaming state holds only a few sums per site and week, regardless of the number of lines.
    """
    sales_df = history_df.filter(is_fill_rate_eligible() & isnotnull("fst_plan_gi_dt"))
    weekly_df = sales_df.groupBy(
        "plnt_cd", trunc_to_week("fst_plan_gi_dt").alias("week")
    ).agg(
        expr("count(*) AS lines"),
        realised_unit_fill().alias("unit_fill_rate_pct"),
        on_time_rate().alias("on_time_rate_pct"),
    )
    table = open_weekly_service_table(history_df.sparkSession, folder)
    return start(weekly_df, table.upsert, folder, "dc_weekly_service", every)


def stream_dc_weekly_service(
    spark: SparkSession,
    data_dir: PathLike,
    output_dir: PathLike | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Process all available history and return fill and on-time rates of uncancelled sales per site and planned week."""
    folder = resolve_output_folder(spark, data_dir, output_dir, "dc_weekly_service")
    stream_df = read_stream(spark, data_dir, "historical", files_per_batch, folder)
    start_weekly_service(stream_df, folder).awaitTermination()
    return open_weekly_service_table(spark, folder).read()
