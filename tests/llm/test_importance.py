from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from orderlens.llm import importance
from orderlens.llm.importance import (
    FeatureHasher,
    importance_resample,
    keep_sampled_documents,
)
from orderlens.sources.tables import create_small_df
from tests.llm import brute_force
from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    make_prose,
    measure_peak_memory,
)
from tests.support import assert_same_rows, settings, values

TARGET_SYLLABLES = ("ka", "zu", "mi")
TARGET = [
    make_prose(seed, 400, TARGET_SYLLABLES) for seed in range(20)
] + EDGE_CASE_TEXTS


def target_table(spark, texts=TARGET):
    return documents(spark, [(None, text) for text in texts])


def test_sample_matches_brute_force_on_edge_cases_regardless_of_partitioning(spark):
    rows = [
        (doc_id, make_prose(doc_id, doc_id % 45)) for doc_id in range(150)
    ] + make_edge_case_rows()
    docs = documents(spark, rows)
    expected = brute_force.importance_sample(rows, TARGET)
    assert_same_rows(importance_resample(docs, target_table(spark)).collect(), expected)
    with settings(
        spark, {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 23}
    ):
        assert_same_rows(
            importance_resample(docs.repartition(5), target_table(spark)).collect(),
            expected,
        )


def test_sample_favors_documents_similar_to_target_and_keeps_them_unchanged(spark):
    similar_rows = [
        (doc_id, make_prose(100 + doc_id, 60, TARGET_SYLLABLES)) for doc_id in range(20)
    ]
    docs = documents(
        spark,
        similar_rows + [(doc_id, make_prose(doc_id, 600)) for doc_id in range(20, 200)],
    )
    sampled_docs = keep_sampled_documents(
        docs, importance_resample(docs, target_table(spark))
    )
    assert sampled_docs.columns == docs.columns and sampled_docs.count() == 50
    assert len(set(values(sampled_docs, "doc_id", "text")) & set(similar_rows)) >= 18


def test_ranking_breaks_ties_by_id_and_spreads_duplicate_rows_across_partitions(spark):
    rows = [(doc_id, "same") for doc_id in [*range(1000), *[5] * 1000]]
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        sample_df = importance_resample(
            documents(spark, rows), target_table(spark), percent=100, min_words=1
        )
    assert_same_rows(
        sample_df.collect(),
        brute_force.importance_sample(rows, TARGET, percent=100, min_words=1),
    )
    assert len(set(values(sample_df, "score"))) < 1000
    assert max(Counter(values(sample_df.select(spark_partition_id()))).values()) < 500


def test_accepts_string_ids_and_empty_inputs_but_rejects_invalid_percent(spark):
    rows = [(f"page/{i}", make_prose(i, 30)) for i in range(8)]
    docs = create_small_df(spark, rows, "doc_id string, text string")
    assert_same_rows(
        importance_resample(docs, target_table(spark, [])).collect(),
        brute_force.importance_sample(rows, []),
    )
    empty_df = importance_resample(documents(spark, []), target_table(spark))
    assert empty_df.collect() == [] and {
        data_type for _, data_type in empty_df.dtypes
    } == {"bigint"}
    with pytest.raises(ValueError, match="between 0 and 100"):
        importance_resample(docs, docs, percent=101)


@pytest.mark.parametrize(("n_buckets", "longest"), [(1, 1), (256, 2), (100_000, 3)])
def test_ngrams_span_chunk_boundaries(monkeypatch, n_buckets, longest):
    monkeypatch.setattr(importance, "STRETCH_BYTES", 7)
    for text in [
        make_prose(1, 50),
        "a" + " " * 40 + "b,c" + "é" * 30,
        *EDGE_CASE_TEXTS[1:],
    ]:
        n_words, buckets = FeatureHasher(n_buckets, longest).hash_text(text.encode())
        assert n_words == len(brute_force.words(text))
        assert sorted(buckets) == sorted(
            brute_force.feature_buckets(text, n_buckets, longest)
        )


def test_long_text_is_fully_hashed_in_bounded_memory():
    text = (make_prose(1, 1000) + " ").encode() * 300
    (n_words, buckets), peak_bytes = measure_peak_memory(
        lambda: FeatureHasher().hash_text(text)
    )
    assert (n_words, len(buckets)) == (300_000, 599_999) and peak_bytes < 4 * len(text)


def test_chunking_does_not_split_words_at_uppercase_letters(spark):
    texts = [
        "WORDS " * 12_000,
        "a" * importance.STRETCH_BYTES + "Bc d",
        make_prose(1, 20_000).upper(),
        "Z" * 100_000,
    ]
    rows = list(enumerate(texts))
    sample_df = importance_resample(
        documents(spark, rows), target_table(spark, texts[:1]), percent=100
    )
    assert values(sample_df, "doc_id", "n_features") == [
        (0, 23_999),
        (1, 3),
        (2, 39_999),
        (3, 1),
    ]
    assert_same_rows(
        sample_df.collect(), brute_force.importance_sample(rows, texts[:1], percent=100)
    )
