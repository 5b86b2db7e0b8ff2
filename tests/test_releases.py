"""Catalog releases: if a replacement fails at any step, readers still see complete tables and a retry finishes it."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.catalog import Catalog

from orderlens.plans.jobs.publishing import replace_live_release
from orderlens.quality.report import ChecksFailed
from orderlens.sources import catalog
from orderlens.sources.catalog import (
    read_release_tables,
    current_release,
    read_current_tables,
    publish_tables,
    roll_back,
)
from orderlens.sources.layouts import DATASET_TABLES
from orderlens.sources.tables import read_tables
from orderlens.sql_definitions import sql_definition
from tests.support import actions, assert_matches_sql, values

NAMES = ("lines", "sites")


class SimulatedFailure(Exception):
    """A stop that is made up for the tests."""


@contextmanager
def catalog_changes(
    stop_at: int | None = None, before_each: Callable = lambda _: None
) -> Iterator[list[str]]:
    """Record DDL statements, failing every statement from zero-based index ``stop_at`` onward."""
    statements = []
    sql = SparkSession.sql
    create = Catalog.createTable

    def record(statement: str) -> None:
        if statement.startswith(("ALTER", "CREATE", "DROP")):
            before_each(statement)
            if len(statements) == stop_at:
                raise SimulatedFailure
            statements.append(statement)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            SparkSession,
            "sql",
            lambda self, query, *args: record(query) or sql(self, query, *args),
        )
        patch.setattr(
            Catalog,
            "createTable",
            lambda self, *args: record(f"CREATE {args[0]}") or create(self, *args),
        )
        yield statements


def publish(spark, namespace: str, folder, label: str, names=NAMES) -> int:
    """Publish a release whose tables use ``label`` as their only column name, value and description."""
    tables = {
        name: spark.range(1, numPartitions=1).select(lit(label).alias(label))
        for name in names
    }
    return publish_tables(
        spark,
        tables,
        namespace,
        folder,
        table_text=lambda _: label,
        column_text=lambda *_: label,
    )


def labels(tables) -> list[str]:
    label_groups = [
        (*df.columns, *values(df), df.schema[0].metadata["comment"])
        for df in tables.values()
    ]
    assert all(len(group) == 3 and len(set(group)) == 1 for group in label_groups)
    return [group[0] for group in label_groups]


def test_failure_at_any_step_keeps_views_readable_and_release_consistent_and_retry_succeeds(
    spark, tmp_path
):
    publish(spark, "stopped", tmp_path, "r1")
    saw_mixed_releases = False
    for step in count():
        old, new = f"r{step + 1}", f"r{step + 2}"
        try:
            with catalog_changes(stop_at=step) as statements:
                publish(spark, "stopped", tmp_path, new)
            break
        except SimulatedFailure:
            view_labels = labels(read_current_tables(spark, "stopped", NAMES))
        saw_mixed_releases |= view_labels == [new, old]
        assert set(view_labels) <= {old, new} and labels(
            read_release_tables(spark, "stopped")
        ) == [old, old]
        assert (
            publish(spark, "stopped", tmp_path, new)
            == current_release(spark, "stopped")
            == step + 2
        )
    assert saw_mixed_releases and not any(
        statement.startswith(("DROP", "CREATE OR")) for statement in statements
    )
    assert (
        labels(read_current_tables(spark, "stopped"))
        == labels(read_release_tables(spark, "stopped"))
        == [new, new]
    )
    assert spark.catalog.getTable("stopped.lines").description == new
    assert labels(read_release_tables(spark, "stopped", release=1)) == ["r1", "r1"]


def test_all_views_exist_and_previous_release_stays_current_during_publish(
    spark, tmp_path
):
    switched_counts = []

    def assert_intermediate_state(_) -> None:
        view_columns = [
            df.columns
            for df in read_current_tables(spark, "nine", DATASET_TABLES).values()
        ]
        switched_counts.append(view_columns.count(["new"]))
        assert view_columns.count(["old"]) == 9 - switched_counts[-1]
        assert [df.columns for df in read_release_tables(spark, "nine").values()] == [
            ["old"]
        ] * 9

    publish(spark, "nine", tmp_path, "old", DATASET_TABLES)
    with catalog_changes(before_each=assert_intermediate_state):
        publish(spark, "nine", tmp_path, "new", DATASET_TABLES)
    assert (
        set(switched_counts) == set(range(10))
        and labels(read_release_tables(spark, "nine")) == ["new"] * 9
    )


def test_failed_release_is_not_readable_by_number_and_its_number_is_reused(
    spark, tmp_path
):
    publish(spark, "retried", tmp_path, "first")
    with catalog_changes(stop_at=7), pytest.raises(SimulatedFailure):
        publish(spark, "retried", tmp_path, "abandoned")
    assert [catalog.get_served_release(spark, "retried", name) for name in NAMES] == [
        2,
        1,
    ]
    with pytest.raises(LookupError, match="no release 2"):
        read_release_tables(spark, "retried", release=2)

    with catalog_changes(stop_at=8) as statements, pytest.raises(SimulatedFailure):
        publish(spark, "retried", tmp_path, "second")
    assert statements[-1].startswith("DROP") and labels(
        read_current_tables(spark, "retried")
    ) == ["first", "first"]
    assert publish(spark, "retried", tmp_path, "second") == 2
    assert labels(read_current_tables(spark, "retried")) == ["second", "second"]


def test_publish_is_idempotent_and_rollback_preserves_release_numbers(spark, tmp_path):
    assert [
        publish(spark, "rolled", tmp_path, label) for label in ("one", "two", "two")
    ] == [1, 2, 2]
    assert len(list(tmp_path.iterdir())) == 2
    second_release = read_release_tables(spark, "rolled")
    roll_back(spark, "rolled", 1)
    assert (
        labels(read_current_tables(spark, "rolled"))
        == labels(read_release_tables(spark, "rolled"))
        == ["one", "one"]
    )
    assert publish(spark, "rolled", tmp_path, "three") == 3 and labels(
        second_release
    ) == ["two", "two"]
    with pytest.raises(LookupError, match="no release 4"):
        roll_back(spark, "rolled", 4)


def test_tables_not_owned_by_a_release_are_never_dropped(spark, tmp_path):
    for schema in ("adopted", "taken_release_1"):
        spark.sql(f"CREATE SCHEMA {schema}")
        spark.range(3, numPartitions=1).write.saveAsTable(f"{schema}.lines")
    with pytest.raises(ValueError, match="belong to no release"):
        publish(spark, "taken", tmp_path, "new")

    def fail_on_create_view(statement: str) -> None:
        if statement.startswith("CREATE VIEW"):
            raise SimulatedFailure

    with catalog_changes(before_each=fail_on_create_view), pytest.raises(
        SimulatedFailure
    ):
        publish(spark, "adopted", tmp_path, "new")
    assert values(spark.table("adopted.lines")) == [0, 1, 2]
    tables_with_map_column = {"lines": spark.sql("SELECT map('a', 1) AS `odd name`")}
    publish_tables(spark, tables_with_map_column, "adopted", tmp_path)
    assert values(spark.table("adopted.lines")) == [{"a": 1}]
    for preserved_table in ("adopted.lines_before_release_1", "taken_release_1.lines"):
        assert values(spark.table(preserved_table)) == [0, 1, 2]


def test_supplied_dataset_replaces_live_release_unless_blocking_check_fails(
    spark, tiny, tmp_path
):
    source = read_tables(spark, tiny)
    rekeyed_df = source["historical"].withColumn(
        "line_id", expr("if(line_id % 2 = 0, -1 - line_id, line_id)")
    )
    stock_df = source["atp_snapshot"]
    updated = source | {
        "historical": rekeyed_df.withColumn("rep", lit("a")),
        "atp_snapshot": stock_df.limit(0),
    }
    report = replace_live_release(
        spark, tiny, tmp_path, namespace="own", next_release=updated
    )
    stats = {name: tuple(metrics) for name, *metrics in report.collect()}
    line_count = rekeyed_df.count()
    rekeyed_count = rekeyed_df.filter("line_id < 0").count()
    stock_count = stock_df.count()
    assert stats.keys() == set(DATASET_TABLES) and stats["atp_snapshot"] == (
        2,
        stock_count,
        0,
        0,
        stock_count,
        0,
    )
    assert stats["historical"] == (
        2,
        line_count,
        line_count,
        rekeyed_count,
        rekeyed_count,
        line_count - rekeyed_count,
    )
    assert (
        read_release_tables(spark, "own", release=1)["historical"].dtypes
        == source["historical"].dtypes
    )

    with pytest.raises(
        ChecksFailed, match="material_known"
    ), catalog_changes() as statements:
        replace_live_release(
            spark,
            tiny,
            namespace="own",
            next_release=tiny,
            blocking=["material_known"],
            strict=True,
        )
    assert not statements and spark.table("own.historical").columns[-1] == "rep"


def test_rebuild_completes_on_retry_and_writes_each_table_once(spark, tiny, tmp_path):
    def fail_during_view_switch(statement: str) -> None:
        if statement.startswith("ALTER VIEW `rebuilt`.`historical` AS"):
            raise SimulatedFailure

    with catalog_changes(before_each=fail_during_view_switch), pytest.raises(
        SimulatedFailure
    ):
        replace_live_release(spark, tiny, tmp_path, namespace="rebuilt")
    assert {
        catalog.get_served_release(spark, "rebuilt", name) for name in DATASET_TABLES
    } == {1, 2}
    assert current_release(spark, "rebuilt") == 1

    with actions(spark) as plans:
        report = replace_live_release(spark, tiny, tmp_path, namespace="rebuilt")
    assert sum("InsertIntoHadoopFsRelation" in plan for plan in plans) == 9
    assert_matches_sql(report, sql_definition(replace_live_release), tiny)
    assert catalog.last_release(spark, "rebuilt") == 2


def test_blocked_rebuild_leaves_no_files_or_schema(spark, empty, tmp_path):
    assert replace_live_release(
        spark, empty, tmp_path, namespace="refused", blocking=["has_rows"]
    ).isEmpty()
    assert not spark.catalog.databaseExists("refused") and not any(tmp_path.iterdir())
