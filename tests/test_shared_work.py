"""Tests for reused computation: metrics collected during materialization, sketches, aggregates and rule counts."""

import re
from collections import Counter
from datetime import timedelta
from functools import partial

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from orderlens.operators import lookups
from orderlens.operators.heavy_hitters import heavy_hitters
from orderlens.operators.lookups import (
    decoded_bytes,
    fits_broadcast,
    join_all_salted,
    materialize_and_measure,
)
from orderlens.plans.jobs import synthesis
from orderlens.plans.jobs.question_set import QUESTIONS, run_question_set
from orderlens.quality.suites import check_tables, write_and_check
from orderlens.sources.tables import discover_tables, read_tables, write_table
from orderlens.synthesis.populations import Population
from tests.support import (
    actions,
    assert_same_rows,
    day,
    physical_plan,
    settings,
    run_concurrently,
    values,
)

HISTORY_QUESTIONS = [
    name
    for name, question in QUESTIONS.items()
    if question.__module__.endswith(("rates", "shortfalls", "punctuality"))
]


@pytest.mark.parametrize("size", [0, 500])
def test_materialize_and_measure_runs_single_action(spark, size):
    text_expr = "if(id % 3 = 0, NULL, repeat('é', int(id))) AS text"
    df = (
        spark.range(size)
        .selectExpr("id", text_expr, "map(id, array('a', NULL)) AS nested")
        .repartition(3)
    )
    with actions(spark) as executed_plans:
        measured = materialize_and_measure(df)
        assert [
            fits_broadcast(measured, measured.decoded_bytes - offset)
            for offset in (0, 1)
        ] == [True, False]
    assert len(executed_plans) == 1 and (measured.size, measured.decoded_bytes) == (
        size,
        decoded_bytes(df),
    )
    projected = measured.without("text").with_number("twice", col("id") * 2)
    assert (
        projected.decoded_bytes == decoded_bytes(projected.rows)
        and projected.rows.count() == size
    )


def test_population_positions_follow_key_hash_order(spark):
    df = spark.range(700).selectExpr(
        "'m' || id AS key", "shiftrightunsigned(xxhash64('m' || id), 1) AS ticket"
    )
    members = Population.of(df, "key").members
    assert [
        position for _, position in values(members.rows, "ticket", "position")
    ] == list(range(700))
    assert members.size == 700 and members.decoded_bytes == decoded_bytes(members.rows)


@pytest.mark.parametrize(
    "generator", [synthesis.synthesize_open_orders, synthesis.synthesize_order_history]
)
def test_line_generator_runs_one_action_per_dimension_without_rescanning(
    spark, tiny, generator
):
    with actions(spark) as executed_plans:
        lines_df = generator(spark, tiny)
    plan = physical_plan(lines_df)
    assert (
        len(executed_plans) == 3
        and plan.count("BroadcastHashJoin") == 3
        and not re.search("FileScan|Window", plan)
    )


def test_sketch_finds_all_hot_keys_when_cardinality_exceeds_capacity(spark):
    skewed_key_expr = "if(id % 3 = 0, NULL, 'm' || if(id % 3 = 1, id, bit_count(id ^ (id - 1)))) AS material"
    df = spark.range(120_000, numPartitions=30).selectExpr(
        skewed_key_expr, "id AS line", "id % 4 AS site", "id % 2 AS run"
    )
    keys = [["material"], ["line"], ["site", "run"]]
    num_slices = 64
    for key, hot_keys in zip(keys, heavy_hitters(df, keys, num_slices), strict=True):
        counts = Counter(df.select(xxhash64(*key)).toArrow()[0].to_pylist())
        load_factors = {
            key_hash: count * num_slices / 120_000 for key_hash, count in counts.items()
        }
        assert {
            key_hash
            for key_hash, load_factor in load_factors.items()
            if load_factor > 1
        } <= hot_keys.keys()
        assert all(
            load_factors[key_hash] <= splits < load_factors[key_hash] + 1.34
            for key_hash, splits in hot_keys.items()
        )
        assert bool(hot_keys) == (key != ["line"])
    assert heavy_hitters(df.filter("line < 0"), keys, num_slices) == [{}, {}, {}]


def test_hot_key_detection_runs_once_for_large_dimensions_and_skips_small_ones(
    spark, monkeypatch
):
    lines_df = spark.range(3000).selectExpr(
        "id AS line_id", "if(id % 2 = 0, 0, id) AS a", "nullif(id % 3, 0) AS b"
    )
    dimensions = {
        key: materialize_and_measure(
            spark.range(2000).selectExpr(f"id AS {key}", f"-id AS of_{key}")
        )
        for key in "ab"
    }
    calls = []
    monkeypatch.setattr(
        lookups,
        "heavy_hitters",
        lambda *args: calls.append(args[1]) or heavy_hitters(*args),
    )
    broadcast_df = join_all_salted(lines_df, dimensions)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 100}), actions(
        spark
    ) as executed_plans:
        salted_df = join_all_salted(lines_df, dimensions)
    assert calls == [[("a",), ("b",)]] and len(executed_plans) == 1
    assert values(salted_df, *broadcast_df.columns) == values(broadcast_df)


@pytest.mark.parametrize(
    ("tables", "as_of", "days_on"),
    [("odd", "2026-09-28", None), ("tiny", "2026-01-15", 10)],
)
def test_history_questions_share_three_scans_and_match_standalone_results(
    spark, request, tmp_path, tables, as_of, days_on
):
    source = request.getfixturevalue(tables)
    options = {
        "as_of": day(as_of),
        "until": days_on and day(as_of) + timedelta(days_on),
    }
    with actions(spark) as executed_plans:
        run_question_set(
            spark, source, tmp_path, questions=HISTORY_QUESTIONS, strict=True, **options
        )
    assert (
        len(HISTORY_QUESTIONS) == 15
        and sum("historical.parquet" in plan for plan in executed_plans) == 3
    )
    answers = discover_tables(spark, tmp_path / "answers")

    def assert_matches_standalone(name: str) -> None:
        supported_options = {
            key: value
            for key, value in options.items()
            if key in (QUESTIONS[name].__kwdefaults__ or ())
        }
        standalone_df = QUESTIONS[name](spark, source, **supported_options)
        assert answers[name].dtypes == standalone_df.dtypes
        assert_same_rows(answers[name].collect(), standalone_df.collect())

    for future in run_concurrently(
        assert_matches_standalone, HISTORY_QUESTIONS
    ).values():
        future.result()


def test_shared_scan_error_fails_only_affected_questions(spark, tiny, tmp_path):
    # Inject a value that overflows when converted to cents.
    (history_df,) = read_tables(spark, tiny, ["historical"]).values()
    write_table(history_df.withColumn("ordr_val", lit(1e30)), tmp_path, "historical")
    selected_questions = [
        name for name in QUESTIONS if re.search("(banner|customer)_last_quarter", name)
    ]
    assert values(
        run_question_set(spark, tmp_path, questions=selected_questions), "status"
    ) == ["error", "ok"]


def test_write_and_check_matches_standalone_checks_and_rereads_only_keys(
    spark, odd, tmp_path
):
    tables = read_tables(spark, odd)
    stored_tables, row_counts, results_df = write_and_check(
        tables, partial(write_table, folder=tmp_path)
    )
    assert (
        values(results_df) == values(check_tables(tables))
        and results_df.dtypes == check_tables(tables).dtypes
    )
    assert all(
        stored_tables[name].dtypes == df.dtypes and row_counts[name] == df.count()
        for name, df in tables.items()
    )
    scanned_columns = re.findall(
        r"(\w+)#",
        ",".join(re.findall(r"FileScan parquet \[(.*?)\]", physical_plan(results_df))),
    )
    assert set(scanned_columns) == {
        *(
            "material",
            "matl_desc",
            "dc",
            "parent_code",
            "customer_group",
            "calendar_dt",
            "period",
            "alloc_status",
        ),
        *("material_desc", "material_parent_cd", "cust_seg_cd", "plnt_cd"),
    }
