"""Shared runner for streaming queries that write to a table through ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderlens.sources.folders import PathLike, join


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    folder: PathLike,
    name: str,
    every: str | None,
) -> StreamingQuery:
    """Start an update-mode query that passes each micro-batch to ``write_batch``, which must be idempotent.

    The checkpoint is stored under ``name`` in the output ``folder`` to keep offsets and state with the table.
    ``every`` is the trigger interval, such as "1 minute". If None, the query processes all available data and stops.
    """
    writer = stream_df.writeStream.outputMode("update").foreachBatch(write_batch)
    writer = writer.option("checkpointLocation", join(folder, "checkpoints", name))
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()
