import random

import pytest

from orderlens.llm.components import EDGE_SCHEMA, connected_components
from orderlens.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from orderlens.sources.tables import create_small_df
from tests.llm import brute_force
from tests.llm.rows import documents, make_edge_case_rows, make_prose
from tests.support import assert_same_rows, settings, values

LONG_TEXT = make_prose(1, 3000)
DOCS = [
    (5, LONG_TEXT),
    (3, f"{LONG_TEXT} appended"),
    (4, LONG_TEXT.upper().replace(" ", "\t\n")),
    (None, LONG_TEXT),
    *make_edge_case_rows(),
]


def to_signed(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def flip_bits(value: int, bits: list[int]) -> int:
    return to_signed(value ^ sum(1 << bit for bit in bits))


def collect_components(spark, fingerprints, **options) -> dict[int, int]:
    fingerprints_df = create_small_df(
        spark, enumerate(fingerprints), "doc_id long, fingerprint long"
    )
    return dict(
        values(
            link_fingerprints(fingerprints_df, **options), "fingerprint", "component"
        )
    )


def test_fingerprints_and_groups_match_brute_force_on_edge_cases(spark):
    expected = [
        (doc_id, to_signed(fingerprint), component_id)
        for doc_id, fingerprint, component_id in brute_force.find_near_duplicates(DOCS)
    ]
    assert [component_id for _, _, component_id in expected[:4]] == [3] * 4
    assert_same_rows(near_duplicate_groups(documents(spark, DOCS)).collect(), expected)


def test_dedup_keeps_one_unchanged_row_per_group(spark):
    docs = documents(spark, DOCS)
    keep_mask = [
        doc_id == component_id
        for doc_id, _, component_id in brute_force.find_near_duplicates(DOCS)
    ]
    expected = {
        row
        for row, is_representative in zip(docs.collect(), keep_mask, strict=True)
        if is_representative
    }
    assert_same_rows(drop_near_duplicates(docs).collect(), expected)


def test_dedup_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("max_distance", [3, 4])
def test_links_pairs_within_hamming_distance_regardless_of_bit_positions(
    spark, max_distance
):
    rng, fingerprints = random.Random(0), []
    for i in range(600):
        base = to_signed(rng.getrandbits(64))
        fingerprints += [base, flip_bits(base, rng.sample(range(64), i % 6))]
    fingerprints += [0, flip_bits(0, [0, 31, 63]), -1, flip_bits(-1, [31, 32, 63])]
    expected = brute_force.cluster_fingerprints(fingerprints, max_distance)
    assert (
        collect_components(spark, fingerprints, max_distance=max_distance) == expected
    )


def test_splitting_oversized_buckets_preserves_components_with_broadcast_disabled(
    spark,
):
    rng = random.Random(1)
    skewed = [flip_bits(77 << 40, rng.sample(range(34), 7)) for _ in range(300)]
    skewed += [
        flip_bits(fingerprint, rng.sample(range(34), 3)) for fingerprint in skewed[:150]
    ]
    fingerprints = [*skewed, *[skewed[0]] * 300]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert collect_components(
            spark, fingerprints, cell_size=100
        ) == brute_force.cluster_fingerprints(fingerprints, 3)


def test_oversized_bucket_of_mutual_near_duplicates_forms_one_component(spark):
    assert collect_components(spark, range(8), cell_size=2) == dict.fromkeys(
        range(8), 0
    )


def test_distributed_connected_components_handles_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(-20, 20), 12)
    edges = [
        *zip(chain, chain[1:]),
        *((500, node) for node in range(100, 400)),
        (100, 500),
        (77, 77),
        (90, 91),
    ]
    roots = brute_force.components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        create_small_df(spark, edges, EDGE_SCHEMA), links_per_task=0
    )
    assert values(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
