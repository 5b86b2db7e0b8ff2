"""Test atomic commits of dataset versions and month partition pruning when reading a period."""

from pathlib import Path

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from orderlens import cli
from orderlens.functions.dates import Period
from orderlens.plans.questions.fill_rates import historical_fill_rate_by_dc_last_month
from orderlens.sources.folders import Folder
from orderlens.sources.layouts import HISTORICAL
from orderlens.sources.manifests import (
    new_version,
    snapshot,
    list_superseded_folders,
    list_versions,
)
from orderlens.sources.months import repartition_by_month, with_month_partitioning
from orderlens.sources.tables import (
    discover_tables,
    resolve_output_folder,
    pin_source,
    read_history,
    read_whole_tables,
    table_names,
    write_table,
    write_tables,
)
from orderlens.sql_definitions import sql_definition
from orderlens.streaming.weekly_service import stream_dc_weekly_service
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    day,
    settings,
    table,
    values,
)


def numbers(spark, **tables: int) -> dict:
    return {
        name: spark.range(value, value + 1, numPartitions=1)
        for name, value in tables.items()
    }


def commit_version(spark, folder, **tables: int) -> None:
    with new_version(spark, folder) as staging_dir:
        write_tables(spark, numbers(spark, **tables), staging_dir)


def contents(spark, source) -> dict[str, int]:
    return {name: df.first().id for name, df in discover_tables(spark, source).items()}


def test_readers_see_previous_snapshot_until_new_version_is_committed(spark, tmp_path):
    write_tables(spark, numbers(spark, a=0, b=0), tmp_path)
    for version in (0, 1):
        pinned_source = pin_source(spark, tmp_path)
        with new_version(spark, tmp_path) as staging_dir:
            write_tables(
                spark, numbers(spark, a=version + 1, b=version + 1), staging_dir
            )
            assert contents(spark, tmp_path) == {"a": version, "b": version}
        assert contents(spark, tmp_path) == {"a": version + 1, "b": version + 1}
        assert contents(spark, pinned_source) == {"a": version, "b": version}
    with pytest.raises(FileNotFoundError, match="no version 3"):
        snapshot(spark, tmp_path, 3)
    with pytest.raises(ValueError, match="holds the input"):
        resolve_output_folder(spark, snapshot(spark, tmp_path, 1), tmp_path, "job")


def test_failure_before_or_during_commit_rolls_back_and_removes_only_its_own_files(
    spark, tmp_path
):
    def inject_failure(*_):
        raise RuntimeError("a stop that is made up for the test")

    commit_version(spark, tmp_path, a=1, b=1)
    with pytest.raises(RuntimeError, match="made up"), new_version(
        spark, tmp_path
    ) as staging_dir:
        inject_failure(write_tables(spark, numbers(spark, a=2), staging_dir))
    assert not Path(staging_dir).exists()
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="made up"
    ):
        patch.setattr(Folder, "holds", inject_failure)
        commit_version(spark, tmp_path, a=3, b=3)
    assert (list_versions(spark, tmp_path), contents(spark, tmp_path)) == (
        [1],
        {"a": 1, "b": 1},
    )
    assert len(list_superseded_folders(spark, tmp_path)) == 1


def test_table_writes_retain_other_tables_and_full_dataset_commit_replaces_all(
    spark, tmp_path
):
    commit_version(spark, tmp_path, a=1, b=1)
    write_tables(spark, numbers(spark, b=2, c=2), tmp_path)
    write_table(*numbers(spark, c=3).values(), tmp_path, "c")
    assert (list_versions(spark, tmp_path), contents(spark, tmp_path)) == (
        [1, 2, 3],
        {"a": 1, "b": 2, "c": 3},
    )
    assert list_superseded_folders(spark, tmp_path, keep=1) == []
    commit_version(spark, tmp_path, a=4)
    assert (
        table_names(spark, tmp_path) == ["a"]
        and len(list_superseded_folders(spark, tmp_path, keep=1)) == 3
    )
    with pytest.raises(FileNotFoundError, match="no table historical in version 4"):
        read_history(spark, tmp_path)


def test_second_commit_of_same_version_fails(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.add_text("manifest", "first é")
    with pytest.raises(FileExistsError):
        folder.add_text("manifest", "second")
    assert folder.names() == ["manifest"] and folder.read_text("manifest") == "first é"


@pytest.fixture(scope="module")
def by_month(spark, tiny, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("by_month")
    with new_version(spark, folder) as staging_dir:
        write_table(
            with_month_partitioning(repartition_by_month(read_history(spark, tiny))),
            staging_dir,
            "historical",
        )
    return folder


def test_last_month_query_prunes_other_month_partitions(spark, tiny, by_month):
    result = historical_fill_rate_by_dc_last_month(spark, by_month)
    assert [Path(file).parent.name for file in result.inputFiles()] == [
        "stored_month=202608"
    ]
    assert len(read_history(spark, by_month).inputFiles()) > 40
    assert values(result) == values(historical_fill_rate_by_dc_last_month(spark, tiny))


def test_partition_column_is_hidden_and_streams_read_all_partitions(
    spark, tiny, by_month
):
    (history_df,) = read_whole_tables(spark, by_month, ["historical"]).values()
    assert (
        history_df.columns
        == discover_tables(spark, by_month)["historical"].columns
        == HISTORICAL.columns
    )
    assert_same_rows(history_df.collect(), read_history(spark, tiny).collect())
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        stream_result = stream_dc_weekly_service(spark, by_month)
    assert assert_matches_sql(
        stream_result, sql_definition(stream_dc_weekly_service), tiny
    )


def test_stream_resumes_after_unrelated_commit_but_rejects_replaced_source_table(
    spark, tmp_path
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    sale = table(
        spark,
        "historical",
        [{"fst_plan_gi_dt": "2026-09-01"}],
        ordr_type_desc="Standard",
        cancelled_fl="NO",
    )
    with new_version(spark, data_dir) as staging_dir:
        write_table(with_month_partitioning(sale), staging_dir, "historical")
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        for table_name in ("other", "historical"):
            assert values(
                stream_dc_weekly_service(spark, data_dir, output_dir), "lines"
            ) == [1]
            write_table(sale, data_dir, table_name)
    with pytest.raises(ValueError, match="historical was replaced"):
        stream_dc_weekly_service(spark, data_dir, output_dir)


def test_period_filter_includes_bounds_and_excludes_null_dates(spark, tmp_path):
    dates = [
        None,
        "1900-01-01",
        "2025-12-30",
        "2025-12-31",
        "2026-01-01",
        "2026-01-02",
        "2026-03-01",
        "9999-12-31",
    ]
    lines = table(
        spark,
        "historical",
        [{"fst_plan_gi_dt": planned_date} for planned_date in dates],
    )
    write_table(with_month_partitioning(lines), tmp_path, "historical")
    expected = {
        None: [1, 2, 3, 4, 5, 6, 7, 8],
        Period(day("2025-12-31"), day("2026-01-01")): [4, 5],
        Period(day("2026-01-02")): [6, 7, 8],
        Period(day("2026-02-01"), day("2026-02-28")): [],
    }
    assert {
        period: values(read_history(spark, tmp_path, period), "line_id")
        for period in expected
    } == expected

    write_table(
        with_month_partitioning(lines.where("line_id < 0").withColumn("own", lit(1))),
        tmp_path,
        "historical",
    )
    (empty_df,) = read_whole_tables(spark, tmp_path, ["historical"]).values()
    assert empty_df.isEmpty() and empty_df.columns == [*HISTORICAL.columns, "own"]


def test_skewed_month_is_split_across_tasks(spark):
    planned_date_expr = "if(id % 4 = 0, date_add(DATE '2026-01-01', int(id % 300)), NULL) AS fst_plan_gi_dt"
    lines = spark.range(40_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS line_id", planned_date_expr
    )
    partition_size_keys = [
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        "spark.sql.files.maxPartitionBytes",
    ]
    with settings(spark, dict.fromkeys(partition_size_keys, "40k")):
        rows = values(
            repartition_by_month(lines).withColumn("task", spark_partition_id())
        )
    assert (
        len(
            {
                partition_id
                for _, planned_date, partition_id in rows
                if planned_date is None
            }
        )
        >= 4
    )


def test_cli_reads_earlier_version(spark, tmp_path, capsys):
    for site in ("EARLIER", "LATER"):
        line = table(
            spark, "historical", [{"plnt_cd": site, "fst_plan_gi_dt": "2026-09-01"}]
        )
        with new_version(spark, tmp_path) as staging_dir:
            write_table(line, staging_dir, "historical")
    assert (
        cli.main(["worst_dc_on_time_this_quarter", str(tmp_path), "--at-version", "1"])
        == 0
    )
    assert "EARLIER" in capsys.readouterr().out


def test_large_month_is_split_across_tasks_despite_small_input_files(spark, tmp_path):
    lines = spark.range(200_000, numPartitions=4).selectExpr(
        "id AS line_id", "DATE '2026-09-01' AS fst_plan_gi_dt"
    )
    stored_df = write_table(lines, tmp_path, "lines")
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}):
        rows = (
            repartition_by_month(stored_df)
            .withColumn("task", spark_partition_id())
            .toArrow()
            .to_pandas()
        )
    assert (
        sorted(rows.line_id) == list(range(200_000))
        and rows.task.value_counts().max() <= 100_000
    )
