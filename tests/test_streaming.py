"""Tests that streaming results match batch results regardless of arrival order, batching, duplicates and restarts."""

import os
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet
import pytest
from pyspark.errors import StreamingQueryException

from orderlens.sources.file_streams import read_stream
from orderlens.sources.incremental import BatchFolders
from orderlens.sources.tables import read_table, table_path
from orderlens.sql_definitions import sql_definition
from orderlens.streaming import (
    allocation_alerts,
    order_book,
    order_intake,
    status_changes,
    weekly_service,
)
from tests.support import assert_matches_sql, assert_same_rows, settings, table, values

STREAMS = {
    order_book.stream_open_order_book: "order_feed",
    order_intake.stream_daily_order_intake: "order_feed",
    weekly_service.stream_dc_weekly_service: "historical",
    status_changes.stream_status_changes: "vulnerability",
    allocation_alerts.stream_allocation_alerts: "allocation",
}


@pytest.fixture(autouse=True)
def two_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


def deliveries(folder: str, name: str) -> list[pyarrow.Table]:
    """Shuffle a table's rows into three chunks and append a duplicate of the first to simulate redelivery."""
    arrow_table = pyarrow.parquet.read_table(table_path(folder, name))
    shuffled_indices = random.Random(0).sample(
        range(len(arrow_table)), len(arrow_table)
    )
    return [arrow_table.take(shuffled_indices[start::3]) for start in (0, 1, 2, 0)]


def add_input_files(input_dir: Path, name: str, chunks: list[pyarrow.Table]) -> None:
    """Append one Parquet file per chunk, each with a modification time 30 days before that of the previous file."""
    folder = Path(table_path(input_dir, name))
    folder.mkdir(parents=True, exist_ok=True)
    for chunk in chunks:
        file_index = len(list(folder.iterdir()))
        path = folder / f"part-{file_index}.parquet"
        mtime = (datetime(2026, 1, 1) - timedelta(30 * file_index)).timestamp()
        pyarrow.parquet.write_table(chunk, path)
        os.utime(path, (mtime, mtime))


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream.__name__)
def test_stream_recovers_from_crash_between_write_and_commit(
    spark, odd, tmp_path, monkeypatch, stream
):
    name = STREAMS[stream]
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    chunks = deliveries(odd, name)
    add_input_files(input_dir, name, chunks[:1])
    assert_matches_sql(
        stream(spark, input_dir, output_dir), sql_definition(stream), input_dir
    )

    original_write = BatchFolders.write

    def write_then_crash(folders, df, batch_id):
        original_write(folders, df, batch_id)
        raise RuntimeError("a crash that is made up for the test")

    add_input_files(input_dir, name, chunks[1:])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patch.setattr(BatchFolders, "write", write_then_crash)
        stream(spark, input_dir, output_dir, files_per_batch=1)
    assert assert_matches_sql(
        stream(spark, input_dir, output_dir, files_per_batch=1),
        sql_definition(stream),
        input_dir,
    )


def test_messages_are_ingested_exactly_once_and_unmodified(spark, odd, tmp_path):
    add_input_files(tmp_path / "inbox", "order_feed", deliveries(odd, "order_feed"))
    order_intake.stream_daily_order_intake(
        spark, tmp_path / "inbox", tmp_path / "output", files_per_batch=2
    )
    ingested_df = order_intake.open_messages_table(spark, tmp_path / "output").read()
    assert_same_rows(
        ingested_df.collect(), read_table(spark, odd, "order_feed").distinct().collect()
    )


def test_running_stream_removes_and_reopens_lines_but_ignores_stale_revisions(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    add_input_files(input_dir, "order_feed", [])
    query = order_book.start_order_book(
        read_stream(spark, input_dir, "order_feed"),
        output_dir,
        every="200 milliseconds",
    )

    def send_and_get_revisions(**message):
        table(spark, "order_feed", [message]).write.parquet(
            table_path(input_dir, "order_feed"), mode="append"
        )
        query.processAllAvailable()
        return values(
            order_book.open_order_book_table(spark, output_dir).read(), "revision"
        )

    try:
        assert send_and_get_revisions(revision=1) == [1]
        assert send_and_get_revisions(revision=3, slip_days=0.0) == []
        assert send_and_get_revisions(revision=2) == []
        assert send_and_get_revisions(revision=4) == [4]
    finally:
        query.stop()


def test_allocation_alert_clears_when_monthly_consumption_drops_to_90_percent_or_less(
    spark, tmp_path
):
    def send_and_get_alerts(period, ordered_qty):
        record = {
            "period": period,
            "ordered_qty": ordered_qty,
            "allocated_qty": 100,
            "calendar_dt": "2026-09-01",
        }
        allocation_df = table(
            spark, "allocation", [record], parent_code="p", customer_group="g"
        )
        add_input_files(tmp_path / "inbox", "allocation", [allocation_df.toArrow()])
        alerts_df = allocation_alerts.stream_allocation_alerts(
            spark, tmp_path / "inbox", tmp_path / "output"
        )
        return values(alerts_df, "pct_consumed")

    assert (send_and_get_alerts("AM", 95), send_and_get_alerts("PM", 85)) == (
        [95.0],
        [],
    )


def test_missing_source_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="order_feed"):
        order_book.stream_open_order_book(spark, tmp_path)
