import random

from orderlens.llm import substring_dedup
from orderlens.llm.substring_dedup import PASSAGE_BYTES, remove_duplicate_substrings
from tests.llm import brute_force
from tests.llm.rows import documents, make_edge_case_rows, make_prose
from tests.support import assert_same_rows, settings


def assert_dedup_matches_brute_force(spark, rows, window_bytes, **options):
    deduped_df = remove_duplicate_substrings(
        documents(spark, rows), window_bytes, **options
    ).select("doc_id", "kept", "removed")
    actual = [
        (doc_id, bytes(kept), list(map(tuple, removed)))
        for doc_id, kept, removed in deduped_df.collect()
    ]
    assert_same_rows(actual, brute_force.deduplicate_substrings(rows, window_bytes))


def test_dedup_handles_edge_case_rows_and_duplicates_at_boundaries(spark):
    shared_text = make_prose(1, 40)
    long_text = make_prose(2, 15_000)
    rows = [
        (10, shared_text),
        (11, f"<{shared_text[:49]}> <{shared_text[60:110]}>"),
        (9, shared_text[-25:]),
        (12, make_prose(3, 30) * 3),
        (13, "é" * 40),
        (14, "©" + "é" * 25 + "è"),
        (15, long_text),
        (16, long_text[PASSAGE_BYTES - 30 : PASSAGE_BYTES + 30]),
        (17, f"shifted {long_text[:50_000]}?{long_text[50_000:]}"),
        (18, "a" * 100_000),
        (19, "a" * 50),
        (None, shared_text),
        (20, shared_text),
        (20, f"other {shared_text}"),
    ]
    assert_dedup_matches_brute_force(spark, rows + make_edge_case_rows(), 50)


def test_dedup_handles_repetitive_corpus_in_small_groups_with_broadcast_disabled(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 200))) for _ in range(300)]
    rows = list(
        zip(
            rng.sample(range(10_000), 900),
            texts + [make_prose(1, 20)] * 600,
            strict=True,
        )
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_dedup_matches_brute_force(spark, rows, 18, group_bytes=16_000)


def test_heavily_duplicated_row_does_not_create_oversized_group(spark, monkeypatch):
    group_bytes = 16_000
    anchor_runs = substring_dedup.anchor_runs

    def anchor_runs_with_size_check(passages, *args):
        if passages.nbytes > 2 * group_bytes:
            raise MemoryError(f"a home holds {passages.nbytes} bytes")
        return anchor_runs(passages, *args)

    monkeypatch.setattr(substring_dedup, "anchor_runs", anchor_runs_with_size_check)
    first = make_prose(1, 20)
    second = make_prose(2, 20)
    rows = [(1, first), *[(2, f"{first} {second}")] * 1000, (3, second)]
    assert_dedup_matches_brute_force(spark, rows, 50, group_bytes=group_bytes)


def test_dedup_handles_empty_short_and_duplicate_free_input(spark):
    for rows in ([], [(1, "short"), (2, "short")], [(1, make_prose(1, 30))]):
        assert_dedup_matches_brute_force(spark, rows, 50)
