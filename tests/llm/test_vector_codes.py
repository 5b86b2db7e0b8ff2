import math
from itertools import pairwise

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from orderlens.llm import vector_codes
from orderlens.llm.kernels.cover_tree import LEAF_SIZE, CoverTree, squared_norms
from orderlens.llm.queries import embedding_codes
from orderlens.llm.vector_codes import Codebooks, train_codebooks
from orderlens.sources.tables import create_small_df, write_table
from tests.llm import brute_force
from tests.llm.rows import with_clashing_columns
from tests.support import assert_same_rows, values

RNG = np.random.default_rng(0)
POINT_CLOUDS = {
    "one point": np.array([[3, -4]]),
    "all equal": np.ones((100, 3), np.int64),
    "full of ties": RNG.integers(-2, 3, (3000, 4)),
    "a line": RNG.integers(-500, 500, (2000, 1)),
    "many dimensions": RNG.integers(-99, 99, (1500, 48)),
    "huge and close": RNG.integers(-1, 2, (2000, 2)) * 2**29
    + RNG.integers(-2, 3, (2000, 2)),
}


def vector_table(spark, rows):
    return with_clashing_columns(
        create_small_df(spark, rows, "vec_id long, vector array<long>")
    )


@pytest.mark.parametrize("name", POINT_CLOUDS)
def test_cover_tree_matches_brute_force_search(name):
    points = POINT_CLOUDS[name]
    tree = CoverTree(points)
    centroids = np.concatenate([points[:20], points[:3], points[-5:] + 1])
    nearest = brute_force.nearest_centres(points, centroids)
    assert tree.nearest(centroids).tolist() == nearest.tolist()
    expected = [
        [*points[nearest == index].sum(axis=0), sum(nearest == index)]
        for index in range(len(centroids))
    ]
    assert tree.totals(centroids).tolist() == expected


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree(np.random.default_rng(1).integers(0, 1000, (1500, 2)))
    for parents, children in pairwise(tree.levels):
        for start, size, squared_radius in zip(*parents, strict=True):
            assert (
                squared_norms(
                    tree.points[start : start + size] - tree.points[start]
                ).max()
                == squared_radius
            )
            if size > LEAF_SIZE:
                child_mask = (children.firsts >= start) & (
                    children.firsts < start + size
                )
                cover_radius_sq = max(
                    4**power for power in range(32) if 4**power < squared_radius
                )
                nodes = tree.points[children.firsts[child_mask]]
                assert (
                    children.firsts[child_mask][0] == start
                    and children.sizes[child_mask].sum() == size
                )
                assert children.squared_radii[child_mask].max() <= cover_radius_sq
                assert all(
                    np.count_nonzero(squared_norms(nodes - node) <= cover_radius_sq)
                    == 1
                    for node in nodes
                )


def test_clustered_points_are_assigned_by_whole_subtrees():
    rng = np.random.default_rng(2)
    centroids = rng.integers(-1000, 1000, (64, 4))
    points = centroids[rng.integers(64, size=30_000)] + rng.integers(
        -10, 10, (30_000, 4)
    )
    assignment = CoverTree(points).assign(centroids)
    assert len(assignment.sizes) < 300 and assignment.distances_computed < 0.01 * len(
        points
    ) * len(centroids)


@pytest.mark.parametrize(("n_rows", "rounds"), [(400, 3), (2, 1)])
def test_blockwise_quantization_matches_reference_lloyd_on_edge_cases(
    spark, monkeypatch, n_rows, rounds
):
    monkeypatch.setattr(vector_codes, "BLOCK_COMPONENTS", 500)
    rows = list(
        enumerate(np.random.default_rng(3).integers(-9, 9, (n_rows, 10)).tolist())
    )
    rows += [rows[1]] * n_rows + [
        (0, [7] * 10),
        (None, [1] * 10),
        (-5, []),
        (-4, [3]),
        (2**63 - 1, [-1] * 11),
    ]
    vectors = vector_table(spark, [*rows, (-9, None), (-8, [1, None])]).repartition(3)
    expected, entries = brute_force.product_quantize(rows, 4, 12, rounds)
    codebooks = train_codebooks(vectors, parts=4, entries=12, rounds=rounds)
    assert codebooks.entries.tolist() == entries.tolist()
    decoded_rows = codebooks.decode(codebooks.encode(vectors)).collect()
    assert_same_rows(
        [(row.vec_id, row.code, row.error) for row in decoded_rows], expected
    )
    for row in decoded_rows:
        padded = row.vector + [0] * (12 - len(row.vector))
        assert (
            sum((a - b) ** 2 for a, b in zip(padded, row.decoded, strict=True))
            == row.error
            and row.cell == "theirs"
        )


def test_embedding_codes_drops_invalid_embeddings_and_groups_null_labels(
    spark, tmp_path
):
    schema = "vec_id long, embedding array<float>, label int"
    rng = np.random.default_rng(4)
    valid_rows = [(i, rng.normal(size=16).tolist(), i % 2 or None) for i in range(200)]
    invalid_rows = [
        (-1, None, 1),
        *((-2, [0.5, x], None) for x in (None, math.nan, math.inf, -math.inf)),
    ]
    write_table(
        create_small_df(spark, valid_rows + invalid_rows, schema),
        tmp_path,
        "embeddings",
    )
    rows = values(embedding_codes(spark, tmp_path), "vec_id", "error", "label_error")
    assert [row[0] for row in rows] == list(range(200))
    assert all(
        0 < total == sum(row[1] for row in rows[vec_id % 2 :: 2])
        for vec_id, _, total in rows
    )

    write_table(create_small_df(spark, invalid_rows, schema), tmp_path, "embeddings")
    assert embedding_codes(spark, tmp_path).collect() == []


def test_training_accepts_empty_input_and_rejects_oversized_values_and_codebooks(spark):
    empty_df = vector_table(spark, [])
    assert train_codebooks(empty_df).encode(empty_df).collect() == []
    with pytest.raises(ValueError, match="too large"):
        train_codebooks(vector_table(spark, [(1, [2**31])]))
    with pytest.raises(ValueError, match="256 entries"):
        train_codebooks(empty_df, entries=257)


@pytest.mark.parametrize("n_rows", [0, 40])
def test_saved_codebooks_round_trip_and_cannot_be_overwritten(spark, tmp_path, n_rows):
    vectors = vector_table(
        spark, list(enumerate(POINT_CLOUDS["many dimensions"][:n_rows].tolist()))
    )
    fitted = train_codebooks(vectors, parts=4, entries=5, rounds=1)
    fitted.save(spark, tmp_path / "codebooks")
    loaded = Codebooks.load(spark, tmp_path / "codebooks")
    assert np.array_equal(loaded.entries, fitted.entries)
    assert values(loaded.encode(vectors), "vec_id", "code") == values(
        fitted.encode(vectors), "vec_id", "code"
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        fitted.save(spark, tmp_path / "codebooks")
