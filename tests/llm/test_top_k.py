import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from orderlens.llm import top_k
from orderlens.llm.kernels.envelopes import Envelopes, summarize_vectors
from orderlens.llm.top_k import quantize, top_k_inner_products
from orderlens.sources.tables import create_small_df
from tests.llm import brute_force
from tests.llm.rows import with_clashing_columns
from tests.support import values


def vectors(spark, rows):
    return with_clashing_columns(
        create_small_df(spark, rows, "vec_id long, vector array<long>")
    )


def random_walks(count: int, width: int) -> list[tuple]:
    return list(
        enumerate(
            np.random.default_rng(0)
            .integers(-9, 10, (count, width))
            .cumsum(axis=1)
            .tolist()
        )
    )


def test_only_finite_vectors_are_quantized(spark):
    rows = list(
        enumerate(
            [[0.5, -0.0001], [], None, [None], [1.0, math.nan], [math.inf], [-math.inf]]
        )
    )
    quantized_df = create_small_df(
        spark, rows, "vec_id long, x array<float>"
    ).withColumn("x", quantize(col("x")))
    assert (
        values(quantized_df.dropna())
        == brute_force.quantized(rows)
        == [(0, [512, -1]), (1, [])]
    )


@pytest.mark.parametrize("block_components", [top_k.BLOCK_COMPONENTS, 1000])
def test_results_are_exact_with_ties_and_ragged_vectors(spark, block_components):
    rows = random_walks(300, 37)
    rows += [(1000 + i, rows[0][1]) for i in range(150)] + [
        (-1, []),
        (-2, [0] * 37),
        (-3, [900, 900]),
    ]
    queries = rows[:-3:10] + rows[-3:]
    result_df = top_k_inner_products(
        vectors(spark, queries), vectors(spark, rows), 7, block_components
    )
    assert values(result_df) == sorted(brute_force.top_k(queries, rows, 7))


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    large_value = 2**61 - 1
    vectors_df = vectors(
        spark,
        [
            (1, [1]),
            (1, [1]),
            (1, [5]),
            (2, [large_value]),
            (3, [-4]),
            (None, [9]),
            (4, None),
            (5, [None]),
        ],
    )
    assert values(top_k_inner_products(vectors_df, vectors_df)) == [
        (1, 1, 2, large_value),
        (1, 2, 3, -4),
        (2, 1, 1, large_value),
        (2, 2, 3, -4 * large_value),
        (3, 1, 1, -4),
        (3, 2, 2, -4 * large_value),
    ]
    empty_df = vectors(spark, [])
    assert (
        top_k_inner_products(vectors_df, empty_df).collect()
        == top_k_inner_products(empty_df, vectors_df).collect()
        == []
    )


def test_int64_score_overflow_raises_instead_of_tying(spark):
    vectors_df = vectors(spark, [(1, [2**62]), (2, [2]), (3, [3])])
    with pytest.raises(PythonException, match="does not fit 64 bits"):
        top_k_inner_products(vectors_df, vectors_df).collect()


def test_skewed_id_is_deduplicated_before_blocks_are_read(spark, monkeypatch):
    rows = random_walks(400, 16)
    read_block = top_k._read_block

    def read_block_with_size_check(block, width):
        if len(block) > 100:
            raise MemoryError(f"a block holds {len(block)} rows")
        return read_block(block, width)

    monkeypatch.setattr(top_k, "_read_block", read_block_with_size_check)
    duplicates = [rows[0]] * 200
    result_df = top_k_inner_products(
        vectors(spark, rows[:3] + duplicates),
        vectors(spark, rows + duplicates),
        5,
        50 * 16,
    )
    assert values(result_df) == sorted(brute_force.top_k(rows[:3], rows, 5))


def test_bounds_prune_most_exact_scoring_on_smooth_vectors(monkeypatch):
    ids, walks = zip(*random_walks(5000, 64), strict=True)
    table = pa.table({"vec_id": ids, "vector": walks})
    scored_counts = []
    exact_scores = top_k._exact_scores

    def exact_scores_spy(queries, rows, candidates, columns):
        scored_counts.append(len(rows))
        return exact_scores(queries, rows, candidates, columns)

    monkeypatch.setattr(top_k, "_exact_scores", exact_scores_spy)
    top_k._search(top_k._read_block(table[:50], 64), top_k._read_block(table, 64), 10)
    assert sum(scored_counts) < 0.03 * 50 * 5000


RAGGED_VECTORS = st.lists(
    st.lists(st.integers(-(2**40), 2**40) | st.integers(-3, 3), max_size=9), min_size=1
)


@settings(deadline=None, database=None)
@given(RAGGED_VECTORS, RAGGED_VECTORS, st.sampled_from([2, 4, 12]))
def test_envelope_is_upper_bound_on_all_scores_in_region(queries, candidates, width):
    def summarize(rows):
        return summarize_vectors(
            pa.array([[7], *rows], pa.list_(pa.int64()))[1:], width
        )

    envelopes = Envelopes(3, width)
    regions = np.arange(len(candidates)) % 2
    envelopes.enclose(regions, summarize(candidates))
    for query, bounds in zip(
        queries, envelopes.bounds(summarize(queries)).tolist(), strict=True
    ):
        for candidate, region in zip(candidates, regions, strict=True):
            assert (
                sum(q * x for q, x in zip(query, candidate, strict=False))
                <= bounds[region]
            )
    assert set(envelopes.likeliest(summarize(queries))) <= set(regions)


def test_prunes_most_pairs_before_block_search_on_clustered_vectors(spark, monkeypatch):
    rng = np.random.default_rng(1)
    centroids = rng.integers(-1000, 1000, (10, 32))
    rows = list(
        enumerate(
            (
                centroids[np.arange(3000) % 10] + rng.integers(-60, 60, (3000, 32))
            ).tolist()
        )
    )
    queries = [row for row in rows[:200] if row[0] % 10 < 3]
    n_pairs = spark.sparkContext.accumulator(0)
    n_shuffled = spark.sparkContext.accumulator(0)
    search = top_k._search

    def search_spy(query_block, candidate_block, *args):
        n_pairs.add(len(query_block.ids) * len(candidate_block.ids))
        n_shuffled.add(len(candidate_block.ids))
        return search(query_block, candidate_block, *args)

    monkeypatch.setattr(top_k, "_search", search_spy)
    result_df = top_k_inner_products(
        vectors(spark, queries), vectors(spark, rows), 5, 250 * 32
    )
    assert values(result_df) == sorted(brute_force.top_k(queries, rows, 5))
    assert n_pairs.value < 0.2 * len(queries) * len(
        rows
    ) and n_shuffled.value < 0.6 * len(rows)


def test_long_vector_does_not_add_padding_to_other_blocks(spark, monkeypatch):
    rows = [*random_walks(400, 16), (-1, [3] * 50_000), (-2, [0] * 49_999 + [2**30])]
    read_block = top_k._read_block

    def read_block_with_width_check(block, width):
        if width > 16 and len(block) > 2:
            raise MemoryError(f"{len(block)} rows were widened to {width}")
        return read_block(block, width)

    monkeypatch.setattr(top_k, "_read_block", read_block_with_width_check)
    result_df = top_k_inner_products(
        vectors(spark, rows[-20:]), vectors(spark, rows), 3, 40_000
    )
    assert values(result_df) == sorted(brute_force.top_k(rows[-20:], rows, 3))


def test_handles_no_queries_and_fewer_than_k_candidates_across_regions(spark):
    rows = [*random_walks(6, 5), (6, [])]
    assert (
        top_k_inner_products(vectors(spark, []), vectors(spark, rows), 10, 16).collect()
        == []
    )
    result_df = top_k_inner_products(
        vectors(spark, rows[-2:]), vectors(spark, rows), 10, 16
    )
    assert values(result_df) == sorted(brute_force.top_k(rows[-2:], rows, 10))
