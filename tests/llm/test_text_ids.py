"""Test string document IDs, since web crawls often key documents by URL or UUID. All URLs here are synthetic."""

import pytest

from orderlens.llm.decontamination import find_contamination
from orderlens.llm.line_dedup import LineIndex
from orderlens.llm.simhash import drop_near_duplicates, near_duplicate_groups
from orderlens.llm.substring_dedup import remove_duplicate_substrings
from orderlens.sources.tables import create_small_df
from tests.llm.rows import make_prose
from tests.support import values

IDS = [f"https://example.net/{name}" for name in "abc"]
BODIES = [make_prose(1, 40), make_prose(2, 40), make_prose(1, 40)]


@pytest.fixture
def docs(spark):
    texts = [f"{body}\nfooter" for body in BODIES]
    return create_small_df(
        spark, zip(IDS, texts), "doc_id string, text string"
    ).coalesce(1)


def test_line_index_insert_and_delete_support_string_ids(spark, docs):
    index = LineIndex.empty(spark, min_documents=3, n_shards=1).insert(docs)
    assert values(index.clean(docs, broadcast_bytes=0)) == list(zip(IDS, BODIES))
    assert values(index.delete(docs.limit(1)).clean(docs)) == values(docs)


def test_near_duplicates_are_grouped_under_minimum_id(docs):
    assert values(near_duplicate_groups(docs), "doc_id", "component_id") == list(
        zip(IDS, [IDS[0], IDS[1], IDS[0]])
    )
    assert values(drop_near_duplicates(docs), "doc_id") == IDS[:2]


def test_finds_contamination_across_multiple_benchmark_blocks(spark, docs):
    benchmark_df = create_small_df(
        spark,
        [("first", BODIES[1]), ("second", "footer")],
        "item_id string, text string",
    )
    contamination_df = find_contamination(docs, benchmark_df, benchmark_block_bytes=10)
    assert values(contamination_df, "doc_id", "n_hit") == list(zip(IDS, [1, 41, 1]))


def test_substring_dedup_fails_fast_on_string_ids(docs):
    with pytest.raises(TypeError, match="must be an integer"):
        remove_duplicate_substrings(docs)
