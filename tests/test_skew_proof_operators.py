"""Tests that skew-resistant ranking, sampling, grid and join operators match their naive equivalents."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id, struct, to_json

from orderlens.functions.dates import Period
from orderlens.functions.draws import RandomColumns
from orderlens.operators.grids import (
    cross_join_values,
    for_each_week,
    repartition_for_fanout,
)
from orderlens.operators.lookups import broadcast_if_small, join_salted, look_up
from orderlens.operators.ranking import (
    range_bucket_id,
    assign_sequential_ids,
    add_running_total,
)
from orderlens.operators.sampling import (
    Quota,
    exact_sample_condition,
    stratified_sample,
)
from orderlens.sources.tables import create_small_df, write_table
from tests.support import day, final_plan, settings, values


def test_running_total_matches_python_reference(spark):
    rng = random.Random(1)
    ids = rng.sample(range(-(10**15), 10**15), 600)
    groups = ["hot", "hot", "cold", None]
    dates = [1, 2, None]
    rows = [
        (key, rng.choice(groups), rng.choice(dates), rng.randint(-5, 9)) for key in ids
    ]
    df = create_small_df(spark, rows, "id bigint, grp string, due int, qty bigint")
    df = df.withColumn("ids", range_bucket_id(df, "id"))
    result_df = add_running_total(
        df, "qty", "total", by=["grp"], blocks=["due", "ids"], order=["id"]
    )

    totals, expected = Counter(), {}
    for key, group, _, quantity in sorted(
        rows, key=lambda row: (row[2] is None, row[2], row[0])
    ):
        totals[group] += quantity
        expected[key] = totals[group]
    assert dict(values(result_df, "id", "total")) == expected


@pytest.mark.parametrize("key", ["id * id * id", "'k' || id"])
def test_range_buckets_are_monotonic_and_balanced(spark, key):
    keys_df = spark.range(5000).selectExpr(f"{key} AS key")
    bucket_ids = [
        bucket_id
        for _, bucket_id in values(
            keys_df.withColumn("range", range_bucket_id(keys_df, "key"))
        )
    ]
    assert bucket_ids == sorted(bucket_ids)
    assert max(Counter(bucket_ids).values()) < 5000 / 6


def test_sequential_ids_are_contiguous_and_independent_of_partitioning(spark):
    keys_df = spark.range(700).selectExpr("'m' || id AS key")
    indexed_df, count, _ = assign_sequential_ids(keys_df, "key")
    assert (values(indexed_df, "position"), count) == (list(range(700)), 700)
    with settings(spark, {"spark.sql.shuffle.partitions": 300}):
        assert values(
            assign_sequential_ids(keys_df.repartition(3), "key").rows
        ) == values(indexed_df)


@pytest.mark.parametrize("ticket", ["random", "id % 3", "0"])
@pytest.mark.parametrize(
    "quota", [Quota(Fraction(1, 15), round_up=True), Quota(Fraction(3, 5))]
)
def test_stratified_sample_selects_lowest_sort_keys_per_stratum(spark, ticket, quota):
    ticket = (
        RandomColumns(1, "test", "id").ticket("t")
        if ticket == "random"
        else expr(f"bigint({ticket})")
    )
    df = spark.range(2000).selectExpr(
        "id", "CASE WHEN id = 0 THEN 'lone' WHEN id > 200 THEN 'hot' END AS lane"
    )
    strata = defaultdict(list)
    for key, lane, sort_key in df.withColumn("ticket", ticket).collect():
        strata[lane].append((sort_key, key))
    expected = {}
    for stratum in strata.values():
        sample_size = max(
            1, (math.ceil if quota.round_up else math.floor)(quota.share * len(stratum))
        )
        expected |= {
            key: len(stratum) / sample_size for _, key in sorted(stratum)[:sample_size]
        }
    assert (
        dict(
            values(stratified_sample(df, ["lane"], quota, ticket, "id"), "id", "weight")
        )
        == expected
    )


@pytest.mark.parametrize(
    ("among", "size"), [("id < 100", 33), ("id < 2", 1), ("id < 0", 0)]
)
def test_exact_sample_selects_at_least_one_row_if_any_are_eligible(spark, among, size):
    df = spark.range(500)
    sort_key = RandomColumns(1, "test", "id").ticket("t")
    is_sampled, count = exact_sample_condition(
        df, expr(among), Quota(Fraction(1, 3)), sort_key, "id"
    )
    assert (
        count
        == size
        == df.filter(is_sampled).count()
        == df.filter(is_sampled).filter(among).count()
    )


@pytest.mark.parametrize("inline_limit", [2, 100])
def test_cross_join_values_returns_same_rows_inlined_or_joined(spark, inline_limit):
    sites_df = create_small_df(spark, [("a",), ("b",), ("c",)], "dc string")
    assert values(cross_join_values(spark.range(2), sites_df, inline_limit)) == [
        (n, dc) for n in (0, 1) for dc in "abc"
    ]


def test_grid_is_empty_for_empty_values_or_period(spark):
    grid_df = cross_join_values(spark.range(2), create_small_df(spark, [], "dc string"))
    assert grid_df.isEmpty() and grid_df.dtypes[-1] == ("dc", "string")
    assert for_each_week(
        spark.range(2), "week", Period(day("2026-10-05"), day("2026-10-04"))
    ).isEmpty()


def test_repartition_for_fanout_preserves_parallelism_after_aggregate_on_same_key(
    spark,
):
    keys_df = spark.range(1000).selectExpr("id % 200 AS key").distinct()
    assert repartition_for_fanout(keys_df, "key").rdd.getNumPartitions() >= 8


def test_look_up_enables_skew_join_against_aggregate(spark):
    ids_df = spark.range(0, 60_000, numPartitions=8)
    facts_df = ids_df.selectExpr(
        "if(id % 3 = 0, 0, id % 997) AS key", "xxhash64(id) AS load"
    )
    summary_df = spark.range(5000).groupBy(expr("id % 997 AS key")).count()
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_conf):
        assert "skew=true" not in final_plan(facts_df.join(summary_df, "key", "left"))
        assert "skew=true" in final_plan(look_up(facts_df, summary_df, ["key"]))


def test_salted_join_distributes_hot_and_null_keys_without_aqe_and_preserves_rows(
    spark,
):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1000 END AS key"
    lines_df = spark.range(9000).selectExpr("id AS line_id", key_expr)
    dimension_df = spark.range(900).selectExpr("id AS key", "id")
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        salted_df = join_salted(lines_df, dimension_df, ["key"])
        unsalted_df = lines_df.join(dimension_df, "key", "left")
        assert values(salted_df) == values(unsalted_df)
        max_sizes = [
            max(Counter(values(df.select(spark_partition_id()))).values())
            for df in (salted_df, unsalted_df)
        ]
    assert max_sizes[0] < 9000 / 5 and max_sizes[1] > 9000 / 3


def test_broadcast_uses_decoded_size_and_respects_session_threshold(spark, tmp_path):
    texts_df = spark.range(2000, numPartitions=1).selectExpr(
        "id AS key", "map(1, array(repeat('long ', 2000))) AS texts"
    )
    long_texts_df = write_table(texts_df, tmp_path, "texts")
    assert sum(file.stat().st_size for file in tmp_path.rglob("part-*")) < 100_000
    lines_df = spark.range(3000).selectExpr("id AS line_id", "id AS key")

    def detect_broadcast_joins(lookup_df):
        joined_dfs = join_salted(lines_df, lookup_df, ["key"]), lines_df.join(
            broadcast_if_small(lookup_df), "key", "left"
        )
        hashed_dfs = [
            df.select("line_id", F.hash(to_json(struct("texts")))) for df in joined_dfs
        ]
        assert values(hashed_dfs[0]) == values(hashed_dfs[1])
        return ["SortMergeJoin" not in final_plan(df) for df in hashed_dfs]

    short_texts_df = long_texts_df.withColumn("texts", lit("short"))
    assert detect_broadcast_joins(short_texts_df) == [
        True,
        True,
    ] and detect_broadcast_joins(long_texts_df) == [False, False]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert detect_broadcast_joins(short_texts_df) == [False, False]
