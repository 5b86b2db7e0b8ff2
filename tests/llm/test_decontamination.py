"""Tests for benchmark decontamination. All benchmark items and documents are synthetic."""

import tracemalloc

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st

from orderlens.llm import decontamination
from orderlens.llm.decontamination import (
    cut_contamination,
    drop_contaminated,
    find_contamination,
)
from orderlens.llm.kernels.text_blocks import single_text_block
from orderlens.sources.tables import create_small_df
from tests.llm import brute_force
from tests.llm.rows import (
    documents,
    make_edge_case_rows,
    make_prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, final_plan, values

QUESTION = "Which of the twelve ferries leaves the north pier first on a Sunday?"
WORDS = QUESTION.split()

ITEMS = [
    (9, QUESTION),
    (10, QUESTION.upper()),
    (10, " ".join(WORDS[:10])),
    (11, "éé İı"),
    (12, "la " * 10),
    (None, "tie"),
    (13, None),
    (14, "?!"),
    (15, " ".join([*WORDS[4:], "morning"])),
]
DOCS = [
    (1, f"{make_prose(1, 50)} {QUESTION} morning {make_prose(2, 50)}"),
    (2, "--".join(WORDS[2:12]).upper()),
    (3, " ".join(WORDS[:9])),
    (4, " ".join(WORDS[9:])),
    (5, "la " * 5000),
    *make_edge_case_rows(),
]


def benchmark(spark, items):
    return with_clashing_columns(
        create_small_df(spark, items, "item_id long, text string").coalesce(1)
    )


@pytest.mark.parametrize(
    "sizes",
    [{}, {"shard_bytes": 64, "benchmark_block_bytes": 150}],
    ids=["whole", "in blocks"],
)
def test_find_contamination_matches_brute_force(spark, sizes):
    actual = find_contamination(
        documents(spark, DOCS), benchmark(spark, ITEMS), **sizes
    )
    expected = [(*row, row[2] > 0) for row in brute_force.contamination(DOCS, ITEMS)]
    assert expected[0] == (1, 114, 14, ["10", "15", "9"], True)
    assert_same_rows(
        actual.select(
            "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
        ).collect(),
        expected,
    )


def test_benchmark_blocks_share_one_scan_and_index_per_shard_without_collecting(
    spark, monkeypatch
):
    index_builds = spark.sparkContext.accumulator(0)
    block_reads = spark.sparkContext.accumulator(0)
    index_cls = decontamination.FMIndex
    from_row = decontamination._from_row
    items = ITEMS + [(100 + i, make_prose(i, 20)) for i in range(1, 11)]
    docs = documents(spark, DOCS[:5]).coalesce(1)
    with monkeypatch.context() as patch:
        patch.setattr(
            decontamination,
            "FMIndex",
            lambda symbols: index_builds.add(1) or index_cls(symbols),
        )
        patch.setattr(
            decontamination,
            "_from_row",
            lambda row: block_reads.add(1) or from_row(row),
        )
        patch.setattr(decontamination, "PHRASES_AT_ONCE", 2)
        for collect_method in ("toArrow", "toLocalIterator"):
            patch.setattr(type(docs), collect_method, None)
        actual = find_contamination(
            docs, benchmark(spark, items), benchmark_block_bytes=120
        )
    actual = actual.select("doc_id", "n_words", "n_hit", "item_ids")
    assert_same_rows(actual.collect(), brute_force.contamination(DOCS[:5], items))
    assert index_builds.value == 1 and block_reads.value >= 10
    plan = final_plan(actual)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def as_block(text: str):
    return single_text_block(np.frombuffer(text.encode(), np.uint8))


@pytest.mark.parametrize("window_words", [1, 3])
def test_chunked_search_matches_single_shard_search(spark, window_words):
    prepared = decontamination._prepare_benchmark(
        benchmark(spark, [(1, "a b é a"), (2, "bb"), (3, "b b")]), window_words, 1000
    )

    @example_settings(max_examples=150, deadline=None, database=None)
    @given(
        st.lists(st.sampled_from(["a ", "B ", "b", "é ", "c", " ", "?!"]), max_size=40),
        st.integers(1, 12),
    )
    def assert_results_match(fragments, shard_bytes):
        block = as_block("".join(fragments))
        (whole,), (chunked,) = (
            decontamination._search(block, prepared, size).to_pylist()
            for size in (1000, shard_bytes)
        )
        assert (
            sorted(chunked.pop("item_ids")) == sorted(whole.pop("item_ids"))
            and chunked == whole
        )

    assert_results_match()


def test_search_covers_long_text_with_peak_memory_below_input_size(spark):
    prepared = decontamination._prepare_benchmark(benchmark(spark, ITEMS[:1]), 10, 1000)
    paragraph = make_prose(1, 1000) + " "
    repeats = (16 << 20) // len(paragraph)
    block = as_block(paragraph * repeats + QUESTION)
    tracemalloc.start()
    (actual,) = decontamination._search(block, prepared, 256 << 10).to_pylist()
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    (span,) = actual["hit_spans"]
    assert block.data[span["start"] : span["end"]].tobytes() == QUESTION[:-1].encode()
    assert actual["n_words"] == span["end_word"] == 1000 * repeats + len(
        WORDS
    ) and peak < len(block.data)


def test_empty_tables(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, ITEMS)).collect()
        == []
    )
    assert values(
        find_contamination(documents(spark, DOCS), benchmark(spark, [])), "n_hit"
    ) == [0] * len(DOCS)


def test_cut_and_drop_remove_only_contaminated_spans_and_documents(spark):
    docs = documents(spark, [(1, f"Né: {QUESTION} Fin, tie."), (2, "clean"), (3, None)])
    cut_df, filtered_df = (
        remove(docs, benchmark(spark, ITEMS))
        for remove in (cut_contamination, drop_contaminated)
    )
    assert values(cut_df, "doc_id", "text") == [
        (1, "Né: ? Fin, ."),
        (2, "clean"),
        (3, None),
    ]
    assert (
        cut_df.columns == docs.columns and filtered_df.collect() == docs.collect()[1:]
    )
    plan = final_plan(filtered_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
