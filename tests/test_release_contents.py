"""Catalog release contents: monthly history partitions, release lineage and integrity of the published rows."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from orderlens import cli
from orderlens.functions.dates import Period
from orderlens.plans.jobs.publishing import (
    export_dataset_files,
    publish_catalog_tables,
    replace_live_release,
)
from orderlens.plans.questions.fill_rates import historical_fill_rate_by_dc_last_month
from orderlens.sources import catalog
from orderlens.sources.catalog import (
    read_release_tables,
    current_release,
    read_current_tables,
    publish_tables,
    roll_back,
)
from orderlens.sources.layouts import DATASET_TABLES, HISTORICAL
from orderlens.sources.months import repartition_by_month, with_month_partitioning
from orderlens.sources.tables import (
    read_history,
    read_tables,
    create_small_df,
    write_tables,
)
from tests.support import assert_same_rows, day, values
from tests.test_releases import SimulatedFailure, catalog_changes, labels, publish

SPECIAL_CHARS_TEXT = "it's \\n \\' \"so\" :path"
LINES = [
    (1, day("2026-07-31")),
    (2, day("2026-08-01")),
    (3, day("2026-09-01")),
    (4, None),
]


def months_read(df) -> set[str]:
    return {Path(file).parent.name for file in df.inputFiles()}


def publish_lines(spark, namespace: str, folder, lines) -> int:
    history = with_month_partitioning(
        create_small_df(spark, lines, "`line id` long, fst_plan_gi_dt date").coalesce(1)
    )
    descriptions = {
        "table_text": lambda _: SPECIAL_CHARS_TEXT,
        "column_text": lambda *_: SPECIAL_CHARS_TEXT,
    }
    return publish_tables(
        spark, {"historical": history}, namespace, folder, **descriptions
    )


@pytest.fixture(scope="module")
def by_month(spark, tiny, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("by_month")
    tables = read_tables(spark, tiny)
    write_tables(
        spark,
        tables
        | {
            "historical": with_month_partitioning(
                repartition_by_month(tables["historical"])
            )
        },
        folder,
    )
    return folder


def test_release_supports_partition_pruning_and_preserves_table_names_and_columns(
    spark, tiny, by_month
):
    report = {
        name: metrics
        for name, *metrics in publish_catalog_tables(
            spark, by_month, namespace="months"
        ).collect()
    }
    num_columns = len(HISTORICAL.columns)
    assert report["historical"] == [
        read_history(spark, tiny).count(),
        num_columns,
        num_columns,
        True,
    ]
    live = read_release_tables(spark, "months")
    assert catalog.list_tables(spark, "months") == list(live) == sorted(DATASET_TABLES)
    result_df = historical_fill_rate_by_dc_last_month(spark, live)
    assert (
        months_read(result_df) == {"stored_month=202608"}
        and len(months_read(live["historical"])) > 40
    )
    assert values(result_df) == values(
        historical_fill_rate_by_dc_last_month(spark, tiny)
    )
    assert_same_rows(
        spark.table("months.historical").collect(), read_history(spark, tiny).collect()
    )
    assert catalog.find_corrupt_tables(spark, "months", 1, compare_values=True) == []


def test_parquet_export_preserves_month_partitions(spark, by_month, tmp_path):
    export_dataset_files(spark, by_month, tmp_path)
    assert months_read(historical_fill_rate_by_dc_last_month(spark, tmp_path)) == {
        "stored_month=202608"
    }


def test_partitioned_release_handles_null_dates_special_characters_and_empty_history(
    spark, tmp_path
):
    publish_lines(spark, "dated", tmp_path / "it's here", LINES)
    live = read_release_tables(spark, "dated")
    since_august = Period(day("2026-08-01"))
    assert (
        values(read_history(spark, live)) == LINES
        and values(read_history(spark, live, since_august)) == LINES[1:3]
    )
    assert [
        field.metadata["comment"] for field in spark.table("dated.historical").schema
    ] == [SPECIAL_CHARS_TEXT] * 2
    assert spark.catalog.getTable("dated.historical").description == SPECIAL_CHARS_TEXT

    live["historical"] = live["historical"].filter("`line id` != 2")
    assert values(read_history(spark, live, since_august)) == LINES[2:3]
    publish_lines(spark, "dated", tmp_path, [])
    assert (
        read_history(spark, read_release_tables(spark, "dated"), since_august).collect()
        == []
    )
    with pytest.raises(ValueError, match="kept for partitioned tables"):
        publish(spark, "dated", tmp_path, "any", ["historical_by_month"])


def test_failure_at_any_partition_registration_step_keeps_previous_release_and_allows_retry(
    spark, tmp_path
):
    publish_lines(spark, "halted", tmp_path, LINES)
    for step in range(2, 8):
        rows_before = values(spark.table("halted.historical"))
        with catalog_changes(stop_at=step), pytest.raises(SimulatedFailure):
            publish_lines(spark, "halted", tmp_path, LINES[:1])
        assert values(spark.table("halted.historical")) == rows_before
        lines = [*LINES, (10 + step, None)]
        assert publish_lines(spark, "halted", tmp_path, lines) == step
        assert values(spark.table("halted.historical")) == lines


def test_changes_after_rollback_are_reported_against_restored_release(
    spark, tiny, tmp_path
):
    source = read_tables(spark, tiny)
    without_stock = source | {"atp_snapshot": source["atp_snapshot"].limit(0)}
    for tables in (source, without_stock):
        publish_tables(spark, tables, "undone", tmp_path)
    roll_back(spark, "undone", 1)
    third_release = source | {
        "dim_location": source["dim_location"].withColumn("plnt_nm", lit("renamed"))
    }
    report = replace_live_release(
        spark, tiny, tmp_path, namespace="undone", next_release=third_release
    )
    assert set(values(report, "live_release", "added_keys", "removed_keys")) == {
        (3, 0, 0)
    }

    log = catalog.get_release_log(spark, "undone")
    assert values(log.filter("release > 1 AND rows_changed")) == [
        (2, 1, False, "atp_snapshot", 0, True),
        (3, 1, True, "dim_location", source["dim_location"].count(), True),
    ]
    assert (
        log.filter("release = 1 AND replaced_release IS NULL AND rows_changed").count()
        == 9
    )

    for release, stock_count in (("2", 0), ("3", source["atp_snapshot"].count())):
        output_dir = tmp_path / f"answer-{release}"
        options = [
            "--from-catalog",
            "--at-version",
            release,
            "--output-dir",
            str(output_dir),
        ]
        assert cli.main(["atp_by_dc_for_sku", "undone", *options]) == 0
        assert spark.read.parquet(
            str(output_dir / "atp_by_dc_for_sku.parquet")
        ).isEmpty() == (not stock_count)


def test_rollback_to_release_with_missing_or_modified_files_fails_without_side_effects(
    spark, tmp_path
):
    publish(spark, "worn", tmp_path / "old", "one")
    publish(spark, "worn", tmp_path / "new", "two")
    assert labels(read_release_tables(spark, "worn", release=1)) == ["one", "one"]
    # Simulate corruption: overwrite one table's value, then delete the other's files as if they had expired.
    (old_release_dir,) = (tmp_path / "old").iterdir()
    spark.sql("SELECT 'altered' AS one").write.parquet(
        str(old_release_dir / "sites.parquet"), "overwrite"
    )
    assert catalog.find_corrupt_tables(spark, "worn", 1) == []
    with pytest.raises(catalog.CorruptReleaseError, match="in sites$"):
        roll_back(spark, "worn", 1, compare_values=True)
    shutil.rmtree(old_release_dir / "lines.parquet")
    with pytest.raises(catalog.CorruptReleaseError, match="in lines$"):
        roll_back(spark, "worn", 1)
    assert current_release(spark, "worn") == 2 and labels(
        read_current_tables(spark, "worn")
    ) == ["two", "two"]
