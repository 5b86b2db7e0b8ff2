"""Streaming job that maintains the open order book from the order feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.streaming import StreamingQuery

from orderlens.functions.measures import is_blocked
from orderlens.operators.feed import is_open
from orderlens.sources.file_streams import FILES_PER_BATCH, read_stream
from orderlens.sources.folders import PathLike, join
from orderlens.sources.incremental import REMOVED, KeyedTable
from orderlens.sources.tables import resolve_output_folder
from orderlens.streaming.runner import start

_SCHEMA = (
    "line_id bigint, revision int, changed_ts timestamp_ntz, ship_to_num string, material string,"
    " plnt_cd string, order_qty double, blocked boolean"
)


def open_order_book_table(spark: SparkSession, folder: PathLike) -> KeyedTable:
    return KeyedTable(spark, join(folder, "open_order_book"), _SCHEMA, ["line_id"])


def start_order_book(
    feed_df: DataFrame, folder: PathLike, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts the latest revision of each open line and deletes closed lines.

    Closed lines stay in the streaming state so that an out-of-order older revision cannot reopen them.
    """
    state = struct(
        "revision",
        "changed_ts",
        "ship_to_num",
        "material",
        "plnt_cd",
        "order_qty",
        is_blocked().alias("blocked"),
        (~is_open()).alias(REMOVED),
    )
    latest_df = (
        feed_df.groupBy("line_id")
        .agg(max_by(state, "revision").alias("state"))
        .select("line_id", "state.*")
    )
    order_book_table = open_order_book_table(feed_df.sparkSession, folder)
    return start(latest_df, order_book_table.upsert, folder, "open_order_book", every)


def stream_open_order_book(
    spark: SparkSession,
    data_dir: PathLike,
    output_dir: PathLike | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Process all available feed data and return the open order lines.

    A line is deleted when it ships or is cancelled, and reinserted if it is reopened.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir, "open_order_book")
    stream_df = read_stream(spark, data_dir, "order_feed", files_per_batch, folder)
    start_order_book(stream_df, folder).awaitTermination()
    return open_order_book_table(spark, folder).read()
