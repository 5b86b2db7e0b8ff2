"""Validate every report on the sample corpus against brute-force results, SQL or held-out labels."""

import struct
import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from orderlens.llm import queries, secret_scan
from orderlens.llm.corpus import read_corpus_table
from orderlens.llm.url_filter import Vocabulary
from orderlens.sql_definitions import sql_definition
from tests.llm import brute_force
from tests.llm.brute_force import digest
from tests.support import assert_matches_sql, assert_same_rows, run_concurrently

REPORTS = [
    queries.token_round_trip,
    queries.benchmark_overlap,
    queries.url_verdicts,
    queries.quality_scores,
    queries.language_predictions,
    queries.common_line_removal,
    queries.near_duplicate_components,
    queries.secret_findings,
    queries.repeated_substring_removal,
    queries.benchmark_like_draw,
    queries.packed_pieces,
    queries.embedding_codes,
]


def stored(folder: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(Path(folder, f"{name}.parquet"))
    return list(zip(*(table[column].to_pylist() for column in columns), strict=True))


@pytest.fixture(scope="module")
def texts(small) -> list[tuple]:
    return stored(small, "documents", "doc_id", "text")


@pytest.fixture(scope="module")
def rows_of(spark, small):
    futures = run_concurrently(lambda query: query(spark, small).collect(), REPORTS)
    return lambda query: futures[query].result()


def test_tokens_match_tiktoken_and_decode_to_original_text(rows_of, texts):
    expected = []
    for doc_id, text in texts:
        ids = brute_force.library_encoding().encode_ordinary(text or "")
        expected.append(
            (
                doc_id,
                len(ids),
                digest(struct.pack(f"<{len(ids)}I", *ids)),
                digest(text or ""),
            )
        )
    assert_same_rows(rows_of(queries.token_round_trip), expected)


def test_benchmark_overlap(rows_of, small, texts):
    overlaps = brute_force.contamination(
        texts, stored(small, "benchmark", "item_id", "text")
    )
    expected = [
        (doc_id, n_words, n_hit, len(ids), digest(",".join(ids)), n_hit > 0)
        for doc_id, n_words, n_hit, ids in overlaps
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(rows_of(queries.benchmark_overlap), expected)


def test_url_verdicts(rows_of, small):
    rows = rows_of(queries.url_verdicts)
    assert {row.rule for row in rows} == {
        None,
        *(rule.host + rule.path for rule in queries.URL_RULES),
    }
    filter_args = queries.URL_RULES, Vocabulary().strict, Vocabulary().soft
    pages = stored(small, "pages", "page_id", "url")
    assert_same_rows(
        rows,
        [
            (page_id, *brute_force.url_verdict(url, *filter_args))
            for page_id, url in pages
        ],
    )


def test_quality_scores_match_reference_forward_pass(spark, rows_of, small, texts):
    weights = queries.train_corpus_quality_model(spark, small).weights
    expected = {
        doc_id: brute_force.quality_score(weights, text) for doc_id, text in texts
    }
    assert {
        row.doc_id: row.score for row in rows_of(queries.quality_scores)
    } == pytest.approx(expected, abs=1e-5)


def test_language_predictions_match_reference_naive_bayes(rows_of, small):
    ids, texts, languages = zip(
        *stored(small, "documents", "doc_id", "text", "lang"), strict=True
    )
    rows = {row.doc_id: row for row in rows_of(queries.language_predictions)}
    train_labels = [
        None if rows[doc_id].held_out else language
        for doc_id, language in zip(ids, languages, strict=True)
    ]
    for doc_id, expected in zip(
        ids, brute_force.naive_bayes(texts, train_labels), strict=True
    ):
        assert rows[doc_id][2:] == pytest.approx(expected)


def test_quality_model_meets_recall_thresholds_on_held_out_labels(
    rows_of, small, texts
):
    labels = dict(stored(small, "labels", "doc_id", "quality"))
    rows = rows_of(queries.quality_scores)
    assert len(rows) == len(texts)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label, min_recall in ((0, 0.85), (1, 0.97)):
        predicted = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predicted.count(label) >= min_recall * len(predicted) > 0


def test_language_predictions_meet_accuracy_threshold_on_held_out_documents(
    rows_of, small
):
    languages = dict(stored(small, "documents", "doc_id", "lang"))
    rows = rows_of(queries.language_predictions)
    assert len(rows) == len(languages)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    is_correct = [
        row.lang_pred == languages[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_common_line_removal(rows_of, texts):
    cleaned = brute_force.remove_common_lines(texts, 10)
    expected = [
        (doc_id, n_lines, len(dropped), digest(clean_text))
        for doc_id, n_lines, dropped, clean_text in cleaned
    ]
    assert any(row[2] for row in expected)
    assert_same_rows(rows_of(queries.common_line_removal), expected)


def test_near_duplicate_components(rows_of, texts):
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in brute_force.find_near_duplicates(texts)
    ]
    assert len({row[2] for row in expected}) < len(expected)
    assert_same_rows(rows_of(queries.near_duplicate_components), expected)


def test_secret_findings(spark, rows_of, small, texts):
    samples = (
        secret_scan.build_training_samples(read_corpus_table(spark, small, "documents"))
        .toArrow()
        .to_pydict()
    )
    mixture_weights = (
        secret_scan.CHARACTER_SHARE,
        secret_scan.CLASS_SHARE,
        secret_scan.UNIFORM_SHARE,
    )
    log_ratios = brute_force.markov_log_ratios(
        zip(*samples.values(), strict=True), mixture_weights
    )
    rows = {row.doc_id: row for row in rows_of(queries.secret_findings)}
    n_model_only_docs = 0
    for doc_id, text in texts:
        spans, row = brute_force.find_pattern_secrets(text), rows.pop(doc_id)
        kinds = [kind for kind, _, _ in spans]
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == (
            *map(kinds.count, brute_force.SECRET_PATTERNS),
            digest(",".join(formatted_spans)),
        )
        all_spans = spans + brute_force.find_random_secrets(
            text, log_ratios, secret_scan.MIN_LOG_RATIO
        )
        assert row.spans == ",".join(
            ":".join(map(str, span))
            for span in sorted(all_spans, key=lambda span: span[1])
        )
        n_model_only_docs += bool(row.spans) and not spans
    assert not rows and n_model_only_docs <= len(texts) // 200


def test_repeated_substring_removal(rows_of, texts):
    sizes = {doc_id: len((text or "").encode()) for doc_id, text in texts}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(deduped_text),
            len(spans),
            digest(deduped_text),
        )
        for doc_id, deduped_text, spans in brute_force.deduplicate_substrings(texts)
    ]
    assert_same_rows(rows_of(queries.repeated_substring_removal), expected)


def test_best_inner_products(spark, small):
    vectors = brute_force.quantized(stored(small, "embeddings", "vec_id", "embedding"))
    result_df = queries.best_inner_products(spark, small)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(
        result_df.collect(),
        brute_force.top_k([row for row in vectors if row[0] % 100 == 0], vectors, 10),
    )


def test_benchmark_like_draw(rows_of, small, texts):
    sampled_rows = brute_force.importance_sample(
        texts, [text for (text,) in stored(small, "benchmark", "text")]
    )
    assert_same_rows(
        rows_of(queries.benchmark_like_draw),
        [(doc_id, *rest) for doc_id, _, *rest in sampled_rows],
    )


def test_packed_pieces(rows_of, texts):
    rows = rows_of(queries.packed_pieces)
    pieces = brute_force.token_pieces(texts, 1024)
    assert rows[0].__fields__ == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert_same_rows(
        [row[:5] for row in rows], [(*piece, zlib.crc32(ids)) for *piece, ids in pieces]
    )
    loads = brute_force.sequence_loads(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert loads == brute_force.best_fit_loads((row.length for row in rows), 1024)
    assert len(loads) < 1.01 * sum(loads) / 1024


def test_embedding_codes(rows_of, small):
    vectors = brute_force.quantized(
        stored(small, "embeddings", "vec_id", "embedding"), 256
    )
    labels = dict(stored(small, "embeddings", "vec_id", "label"))
    error_by_label = Counter()
    encoded, codebooks = brute_force.product_quantize(vectors, 16, 64, 2)
    for vec_id, _, error in encoded:
        error_by_label[labels[vec_id]] += error
    codebook_digest = digest(
        ",".join(
            str(x) for codebook in codebooks for centroid in codebook for x in centroid
        )
    )
    expected = [
        (vec_id, code.hex(), error, error_by_label[labels[vec_id]], codebook_digest)
        for vec_id, code, error in encoded
    ]
    assert_same_rows(rows_of(queries.embedding_codes), expected)


@pytest.mark.parametrize(
    "query", [queries.common_line_removal, queries.best_inner_products]
)
def test_report_matches_sql_definition(spark, tiny, query):
    assert assert_matches_sql(query(spark, tiny), sql_definition(query), tiny) > 0
