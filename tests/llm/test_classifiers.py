"""Tests for the quality and language identification models, using synthetic labelled texts."""

from collections import Counter

import numpy as np
import pytest

from orderlens.llm import language_id
from orderlens.llm.corpus import bounded_sample
from orderlens.llm.language_id import SMOOTHING, UNDETERMINED, train_language_model
from orderlens.llm.quality import train_quality_model
from orderlens.sources.tables import create_small_df
from tests.llm import brute_force
from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    make_text_block,
    make_prose,
    measure_peak_memory,
)
from tests.support import values

LANGUAGES = {
    "aa": ("th", "an", "ing", "er"),
    "bb": ("sch", "ung", "ä", "er"),
    "cc": ("ни", "ко", "ст", "ов"),
}


def make_low_quality_text(seed: int, n_words: int = 80) -> str:
    text = make_prose(seed, n_words)
    return [
        text.replace(" ", "### "),
        text.upper().replace(" ", "!! "),
        f"{text.split()[0]} " * n_words,
    ][seed % 3]


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def quality_model(spark):
    docs = [
        (seed, make_prose(seed, 80) if seed % 2 else make_low_quality_text(seed))
        for seed in range(120)
    ]
    edge_case_labels = [(None, 1), (1, None), (2, 7), (5555, 0), (1000, 1), (3, 1)]
    labels_df = labels(spark, [(seed, seed % 2) for seed, _ in docs] + edge_case_labels)
    return train_quality_model(
        documents(spark, docs + make_edge_case_rows()), labels_df, steps=150
    )


def test_keep_good_drops_unseen_low_quality_rows_and_preserves_the_rest(
    spark, quality_model
):
    docs = documents(
        spark,
        [
            (seed, make_prose(seed, 60) if seed % 2 else make_low_quality_text(seed))
            for seed in range(200, 260)
        ],
    )
    assert (
        quality_model.keep_good(docs).collect()
        == docs.filter("doc_id % 2 = 1").collect()
    )


def test_quality_score_depends_only_on_full_text(spark, quality_model):
    good_text = make_prose(1, 2000)
    rows = [
        (1, good_text),
        (2, good_text + make_low_quality_text(0, 200_000)),
        (3, good_text),
        *make_edge_case_rows(),
    ]
    scored = (
        quality_model.score(documents(spark, rows)).select("doc_id", "score").collect()
    )
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    scores = dict(scored)
    assert scores[2] < 0.1 < 0.9 < scores[1] == pytest.approx(scores[3]) and scores[
        1000
    ] == pytest.approx(scores[1001])


@pytest.mark.parametrize(("known", "prior"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_quality_score_falls_back_to_prior_when_a_class_is_missing(spark, known, prior):
    docs = documents(spark, [(1, "one"), (2, None)])
    model = train_quality_model(docs, labels(spark, known))
    assert values(model.score(docs), "score") == pytest.approx([prior] * 2)
    assert model.keep_good(documents(spark, [])).collect() == []


def test_bounded_sample_respects_limits_without_truncating_under_any_partitioning(
    spark,
):
    docs = documents(spark, [(i, "x" * (10 if i % 10 else 500)) for i in range(200)])
    ids = docs.select("doc_id")
    assert bounded_sample(docs, ids, 7, 10**6).count() == 7
    first, second = (
        bounded_sample(df, ids, 100, 500).collect()
        for df in (docs, docs.repartition(5))
    )
    lengths = [len(text) for _, text in first]
    assert (
        first == second
        and set(lengths) == {10, 500}
        and 450 < sum(min(length, 50) for length in lengths) <= 500
    )
    assert (
        values(bounded_sample(docs, ids.filter("doc_id % 10 = 0"), 100, 100), "text")
        == ["x" * 500] * 10
    )


def test_bounded_sample_deduplicates_by_id(spark):
    rows = [(i, "text") for i in range(30)]
    unique_docs = documents(spark, rows)
    expected = values(
        bounded_sample(unique_docs, unique_docs.select("doc_id"), 5, 10**6)
    )
    hot_id = expected[0][0]
    docs = documents(
        spark, rows + [(hot_id, "text" + "!" * (i % 3)) for i in range(300)]
    )
    assert values(bounded_sample(docs, docs.select("doc_id"), 5, 10**6)) == expected


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (seed, make_prose(seed, 40, LANGUAGES[lang]), lang)
        for seed in range(10)
        for lang in LANGUAGES
    ]
    return documents(
        spark,
        [*rows, rows[0], (None, None, "aa"), (7, "unlabelled", None)],
        ", lang string",
    )


def test_predicts_language_of_unseen_text_and_undetermined_without_letters(
    spark, labelled
):
    rows = [
        (0, make_prose(seed, 6, LANGUAGES[lang]).title(), lang)
        for seed in range(50, 70)
        for lang in LANGUAGES
    ]
    rows.append(
        (
            0,
            make_prose(1, 500, LANGUAGES["aa"])
            + make_prose(1, 50_000, LANGUAGES["cc"]),
            "cc",
        )
    )
    rows += [
        (*row, None if any(map(str.isalpha, row[1] or "")) else UNDETERMINED)
        for row in make_edge_case_rows()
    ]
    model = train_language_model(labelled)
    actual = (
        model.predict(documents(spark, rows, ", lang string"))
        .select("lang", "lang_pred", "score")
        .collect()
    )
    assert (
        len(actual) == len(rows) and model.predict(documents(spark, [])).collect() == []
    )
    for lang, predicted, score in actual:
        assert predicted == lang if lang else predicted in LANGUAGES
        assert score == 0 if lang == UNDETERMINED else 1 / 3 <= score <= 1
    assert values(model.predict(documents(spark, [(1, None)])), "lang_pred") == [
        UNDETERMINED
    ]


def test_noisy_labels_only_add_sparse_entries_and_leave_other_languages_unchanged(
    spark, labelled
):
    noisy_docs = documents(
        spark, [(i, "ab", f"stray {i}") for i in range(300)], ", lang string"
    )
    clean_model = train_language_model(labelled)
    noisy_model = train_language_model(labelled.union(noisy_docs))
    assert (
        len(noisy_model.languages) == 303
        and noisy_model.bucket_bits == clean_model.bucket_bits
    )
    assert (
        noisy_model.log_gains[: clean_model.offsets[-1]].tolist()
        == clean_model.log_gains.tolist()
    )
    assert len(noisy_model.buckets) == len(clean_model.buckets) + 300 * len(
        brute_force.ngram_buckets("ab")
    )
    excess_mass = np.add.reduceat(
        np.expm1(noisy_model.log_gains), noisy_model.offsets[:-1]
    )
    assert SMOOTHING * (
        1 + excess_mass / 2**noisy_model.bucket_bits
    ) == pytest.approx(1)
    with pytest.raises(ValueError, match="raise max_model_bytes"):
        train_language_model(labelled, max_model_bytes=1000)


def test_chunked_ngram_counting_covers_long_text_in_bounded_memory(monkeypatch):
    def count_ngrams(block) -> Counter:
        _, buckets, counts = hasher.count(block)
        return Counter(dict(zip(buckets.tolist(), counts.tolist(), strict=True)))

    hasher = language_id.NgramHasher(language_id.BUCKET_BITS)
    block = make_text_block("né, " * (13 << 20))
    once, twice = (
        Counter(brute_force.ngram_buckets("né, " * repeats)) for repeats in (1, 2)
    )
    actual, peak = measure_peak_memory(lambda: count_ngrams(block))
    assert actual == {
        bucket: once[bucket] + (twice[bucket] - once[bucket]) * ((13 << 20) - 1)
        for bucket in twice
    }
    assert peak < 24 << 20 < 64 << 20 < len(block.data)

    monkeypatch.setattr(language_id, "BLOCK_BYTES", 3)
    for text in [
        make_prose(1, 9, LANGUAGES["cc"]),
        " a  b... 中😀文",
        *EDGE_CASE_TEXTS[1:],
    ]:
        assert count_ngrams(make_text_block(text)) == Counter(
            brute_force.ngram_buckets(text)
        )


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    tied_docs = documents(
        spark, [(1, "same", "bb"), (2, "same", "aa")], ", lang string"
    )
    assert (
        values(train_language_model(tied_docs).predict(tied_docs), "lang_pred", "score")
        == [("aa", 0.5)] * 2
    )
    assert (
        values(train_language_model(tied_docs.limit(0)).predict(tied_docs), "lang_pred")
        == [UNDETERMINED] * 2
    )
