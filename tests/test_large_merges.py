"""A merge with too many changed IDs to broadcast still shuffles little more than the changed rows."""

import pytest

from orderlens.operators import lookups
from orderlens.plans.jobs.history_copies import merge_order_updates
from orderlens.sources.layouts import LAYOUTS
from tests.support import settings, values


def bytes_shuffled(spark) -> int:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_lines_without_updates_are_not_shuffled(spark, tmp_path):
    history = spark.range(100_000).selectExpr(
        "id AS line_id", "sha2(string(id), 512) AS matl_desc"
    )
    feed = spark.range(0, 100_000, 100).selectExpr("id AS line_id", "1 AS revision")
    source = {
        name: df.to(LAYOUTS[name].schema)
        for name, df in {"historical": history, "order_feed": feed}.items()
    }
    bytes_before = bytes_shuffled(spark)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 100}):
        merged_df = merge_order_updates(spark, source, tmp_path)
    assert 0 < bytes_shuffled(spark) - bytes_before < 1_000_000
    assert values(merged_df.groupBy("origin").count()) == [
        ("kept", 99_000),
        ("updated", 1000),
    ]


@pytest.mark.parametrize("filter_bytes", [0, 1 << 20])
def test_filter_by_keys_is_exact_even_with_saturated_bloom_filter(
    spark, monkeypatch, filter_bytes
):
    monkeypatch.setattr(lookups, "FILTER_BYTES", filter_bytes)
    df = spark.range(-2000, 2000).selectExpr("nullif(int(id DIV 2), 0) AS key")
    keys = lookups.materialize_and_measure(
        spark.range(-700, 5000, 7).selectExpr("nullif(id, 0) AS key")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 100}):
        matched_keys = values(lookups.filter_by_keys(df, keys, "key"))
    assert matched_keys == sorted([key for key in range(-700, 1000, 7) if key] * 2)
