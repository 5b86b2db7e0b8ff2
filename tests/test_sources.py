import gzip
import re
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from orderlens.functions.digests import fingerprint
from orderlens.sources.csv_files import write_csv
from orderlens.sources.folders import Folder
from orderlens.sources.incremental import InsertOnlyTable, KeyedTable
from orderlens.sources.layouts import LAYOUTS, UNDOCUMENTED, describe_column
from orderlens.sources.layouts.stock_columns import METRICS, StockColumn, extract_sites
from orderlens.sources.tables import (
    discover_tables,
    resolve_output_folder,
    read_table,
    read_tables,
    register_views,
    create_small_df,
    write_table,
)
from orderlens.sources.workspace import new_folder, scratch_folder, shared_folder
from tests.support import day, values


def test_declared_schemas_match_stored_tables_and_are_fully_documented(spark, tiny):
    for name, stored_df in discover_tables(spark, tiny, among=LAYOUTS).items():
        assert read_table(spark, tiny, name).dtypes == stored_df.dtypes
        assert UNDOCUMENTED not in {
            describe_column(name, column) for column in stored_df.columns
        }


def test_order_book_preserves_stock_columns_for_arbitrary_sites(spark, tiny, tmp_path):
    order_book_df = read_table(spark, tiny, "shipments")
    write_table(
        order_book_df.toDF(
            *(name.replace("xo52", "zz99") for name in order_book_df.columns)
        ),
        tmp_path,
        "shipments",
    )
    assert extract_sites(read_table(spark, tmp_path, "shipments").columns) == [
        "VA14",
        "VA27",
        "VE35",
        "ZZ99",
    ]


def test_network_totals_are_not_parsed_as_site_stock_columns():
    assert StockColumn.parse("US10_Blocked_Inventory_CS") == (
        "US10",
        "blocked_inventory",
        "cs",
    )
    assert not any(
        map(StockColumn.parse, ["total_atp_ea", "network_in_transit_ea", "va14_atp_kg"])
    )


def test_stock_column_names_round_trip_for_any_site_code():
    sites = [
        "VA14",
        "va14",
        "Va14",
        "VA-27",
        "VA_45_27",
        "TOTAL",
        "NETWORK",
        "TOTALS",
        "",
        "_",
        "a.b `c`\n",
        "É",
        "ß",
    ]
    columns = [StockColumn(site, metric, "ea") for site in sites for metric in METRICS]
    assert all(re.fullmatch("[a-z0-9_]+", column.name) for column in columns)
    assert [StockColumn.parse(column.name.upper()) for column in columns] == columns


def test_fingerprint_is_sensitive_to_null_position(spark):
    dfs = (
        create_small_df(spark, [row], "a string, b string")
        for row in [("x", None), (None, "x")]
    )
    assert len({df.agg(fingerprint(df.columns)).first() for df in dfs}) == 2


def test_tables_can_be_queried_in_sql(spark, tiny):
    register_views(read_tables(spark, tiny, ["dim_location"]))
    assert values(
        spark.sql("SELECT count_if(is_distribution_center) FROM dim_location")
    ) == [4]
    spark.catalog.dropTempView("dim_location")


def test_csv_round_trip_preserves_values(spark, tmp_path):
    # Synthetic edge cases for CSV quoting, escaping and null handling.
    texts = [None, "", " ", "007", "NA", "null", "\\N", '"', '""', "a\\", '\\"', "a,b"]
    texts += ["a\r\nb", "\n", "#", "\x00", " é😀 "]
    timestamp = datetime(2026, 9, 27, 2, 30, 0, 123456)
    rows = [
        (text, 0.1 + 0.2, timestamp, day("2026-01-02"), True, text) for text in texts
    ] + [(None,) * 6]
    original_df = create_small_df(
        spark,
        rows,
        "first string, x double, at timestamp_ntz, on date, flag boolean, last string",
    )
    assert values(write_csv(original_df, tmp_path, "awkward")) == values(original_df)


def test_csv_includes_header_and_is_gzipped_by_default(spark, tmp_path):
    df = spark.range(1000, numPartitions=1).selectExpr("id", "'Standard order' AS kind")
    assert values(write_csv(df, tmp_path, "packed")) == values(df)
    (gzip_file,) = (tmp_path / "packed.csv").glob("part-*.csv.gz")
    assert values(write_csv(df, tmp_path, "plain", "none")) == values(df)
    (plain_file,) = (tmp_path / "plain.csv").glob("part-*.csv")
    assert gzip.decompress(
        gzip_file.read_bytes()
    ) == plain_file.read_bytes() and plain_file.read_text().startswith("id,kind\n")
    assert 5 * gzip_file.stat().st_size < plain_file.stat().st_size


def test_resolve_output_folder_rejects_paths_that_overwrite_input(
    spark, tiny, tmp_path
):
    input_dir = tmp_path / "inputs"
    sites_df = write_table(
        read_table(spark, tiny, "dim_location"), input_dir, "dim_location"
    )
    (tmp_path / "link").symlink_to(input_dir)
    for source in (input_dir, {"dim_location": sites_df}):
        for output_dir in (
            input_dir,
            f"file:{input_dir}/",
            input_dir / ".." / "inputs",
            tmp_path / "link",
            tmp_path,
        ):
            with pytest.raises(ValueError, match="holds the input"):
                resolve_output_folder(spark, source, output_dir, "job")
        for output_dir in (
            input_dir / "dim_location.parquet",
            input_dir / "dim_location.parquet" / "below",
        ):
            with pytest.raises(ValueError, match="input"):
                resolve_output_folder(spark, source, output_dir, "job")
        for output_dir in (tmp_path / "inputs-2", input_dir / "beside_the_tables"):
            assert resolve_output_folder(spark, source, output_dir, "job") == str(
                output_dir
            )


def test_working_folders_use_checkpoint_dir_and_scratch_is_cleaned_up(spark):
    assert Path(new_folder(spark, "job")).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )
    with scratch_folder(spark, "job") as scratch_dir:
        write_table(spark.range(1), scratch_dir, "staged")
        assert Path(scratch_dir).exists()
    assert not Path(scratch_dir).exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_keyed_table_applies_upserts_and_deletes_across_snapshots_and_replays(
    spark, tmp_path
):
    table = KeyedTable(
        spark, str(tmp_path), "key string, value int", ["key"], snapshot_every=2
    )
    batches = [
        [("a", 0, False), (None, 0, False), ("never", 0, True)],
        [("a", 1, True), ("b", 1, None)],
        [(None, 2, False)],
        [("a", 3, False), (None, 3, True)],
    ]
    expected = {}
    for batch_id, changes in enumerate(batches):
        for _ in range(2):
            table.upsert(
                create_small_df(
                    spark, changes, "key string, value int, removed boolean"
                ),
                batch_id,
            )
        assert dict(values(table.read(before=batch_id))) == expected
        expected |= {key: None if removed else value for key, value, removed in changes}
        expected = {key: value for key, value in expected.items() if value is not None}
        assert sorted(values(table.read()), key=str) == sorted(
            expected.items(), key=str
        )


def test_keyed_table_ignores_uncommitted_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    table.upsert(spark.range(1), 0)
    writer_without_marker = spark.range(5).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer_without_marker.parquet(str(tmp_path / "changes" / "batch=1"))
    assert (values(table.read()), table.last_batch()) == ([0], 0)


def test_upsert_checks_only_batches_since_latest_snapshot(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    checked_names = []
    original_holds = Folder.holds
    for batch_id in range(500):
        (tmp_path / "changes" / f"batch={batch_id}").mkdir(parents=True)
        (tmp_path / "changes" / f"batch={batch_id}" / "_SUCCESS").touch()
    spark.range(1).write.parquet(str(tmp_path / "snapshots" / "batch=499"))
    monkeypatch.setattr(
        Folder,
        "holds",
        lambda folder, name: checked_names.append(name) or original_holds(folder, name),
    )
    table.upsert(spark.range(1, 2), 500)
    assert len(checked_names) == 1 and values(table.read()) == [0, 1]


def test_insert_prunes_partitions_and_is_idempotent(spark, tmp_path):
    schema = "id bigint, day date"
    days = [day("2026-01-01"), day("2026-05-01"), day("2026-09-01")]
    table = InsertOnlyTable(spark, str(tmp_path), schema, ["id"], col("day"))
    assert table.read().isEmpty()
    table.insert(create_small_df(spark, enumerate(days), schema), 0)

    # Corrupt a file in the partition between the two that the batch touches, so the insert fails if it reads it.
    (middle_partition_file,) = tmp_path.glob("rows/period=2026-05-01/batch=0/part-*")
    original_bytes = middle_partition_file.read_bytes()
    middle_partition_file.write_bytes(b"unreadable")
    for _ in range(2):
        inserted_df = table.insert(
            create_small_df(spark, [(0, days[0]), (3, days[2]), (3, days[2])], schema),
            1,
        )
        assert values(inserted_df) == [(3, days[2])]
    middle_partition_file.write_bytes(original_bytes)
    assert values(table.read(), "id") == [0, 1, 2, 3]
