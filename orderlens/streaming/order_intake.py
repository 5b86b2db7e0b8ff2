"""Exactly-once ingestion of order messages, with daily intake and late-arrival metrics per site."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, to_date
from pyspark.sql.streaming import StreamingQuery

from orderlens.functions.dates import trunc_to_week
from orderlens.sources.file_streams import FILES_PER_BATCH, read_stream
from orderlens.sources.folders import PathLike, join
from orderlens.sources.incremental import InsertOnlyTable, KeyedTable
from orderlens.sources.layouts import ORDER_FEED
from orderlens.sources.tables import resolve_output_folder
from orderlens.streaming.runner import start

LATE_AFTER_HOURS = 24

_KEY = ["changed_on", "plnt_cd"]
_SCHEMA = (
    "changed_on date, plnt_cd string, messages bigint, first_messages bigint, first_qty double,"
    " cancellations bigint, late_messages bigint"
)
_AGGREGATIONS = {
    "messages": "count(*)",
    "first_messages": "count_if(revision = 1)",
    "first_qty": "coalesce(sum(order_qty) FILTER (WHERE revision = 1), 0)",
    "cancellations": "count(cancel_cd)",
    "late_messages": f"count_if(received_ts > changed_ts + INTERVAL {LATE_AFTER_HOURS} HOURS)",
}


def open_messages_table(spark: SparkSession, folder: PathLike) -> InsertOnlyTable:
    path = join(folder, "order_messages")
    key_cols = ["line_id", "revision"]
    return InsertOnlyTable(
        spark,
        path,
        ORDER_FEED.schema,
        key_cols,
        period=trunc_to_week(to_date("changed_ts")),
    )


def open_intake_table(spark: SparkSession, folder: PathLike) -> KeyedTable:
    return KeyedTable(spark, join(folder, "daily_order_intake"), _SCHEMA, _KEY)


def start_order_intake(
    feed_df: DataFrame, folder: PathLike, every: str | None = None
) -> StreamingQuery:
    """Start a query that ingests order messages and updates the daily intake totals.

    Messages are deduplicated against the landing table, so the query itself is stateless.
    """
    landing_table = open_messages_table(feed_df.sparkSession, folder)
    intake_table = open_intake_table(feed_df.sparkSession, folder)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        inserted_df = landing_table.insert(batch_df, batch_id)
        by_day_and_site = inserted_df.groupBy(
            F.expr("date(changed_ts) AS changed_on"), "plnt_cd"
        )
        increments_df = by_day_and_site.agg(
            *(F.expr(f"{expr} AS {name}") for name, expr in _AGGREGATIONS.items())
        )
        totals_df = (
            increments_df.withColumn("touched", lit(True))
            .unionByName(intake_table.read(before=batch_id), allowMissingColumns=True)
            .groupBy(*_KEY)
            .agg(
                *(F.expr(f"sum({name}) AS {name}") for name in _AGGREGATIONS),
                F.expr("bool_or(touched) AS touched"),
            )
        )
        intake_table.upsert(totals_df.filter("touched"), batch_id)

    return start(feed_df, write_batch, folder, "daily_order_intake", every)


def stream_daily_order_intake(
    spark: SparkSession,
    data_dir: PathLike,
    output_dir: PathLike | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Process all available feed data and return intake metrics per day and site.

    The metrics cover messages, new lines and their quantity, cancellations and late-arriving messages.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir, "daily_order_intake")
    stream_df = read_stream(spark, data_dir, "order_feed", files_per_batch, folder)
    start_order_intake(stream_df, folder).awaitTermination()
    return open_intake_table(spark, folder).read()
