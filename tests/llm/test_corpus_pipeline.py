"""Tests for the corpus pipeline, using the sample corpus with synthetic test cases injected."""

from pathlib import Path

import pytest

import corpus_pipeline
from orderlens.llm.corpus import read_corpus_table
from orderlens.sources.tables import write_table
from tests.llm import brute_force
from tests.llm.rows import CLASHING_COLUMNS, documents, make_edge_case_rows
from tests.support import assert_same_rows, run_concurrently, values

JUNK = 5000
COPY = 5001
LEAK = 5002
FOOTER_ONLY = 5003
FIRST_WITH_FOOTER = 5010
FIRST_OF_MANY_COPIES = 5100


@pytest.fixture(scope="module")
def clean_texts(spark, small) -> list[str]:
    """Return high-quality single-line texts that do not overlap with the tiny corpus or the benchmark."""
    docs, labels = (
        read_corpus_table(spark, small, name) for name in ("documents", "labels")
    )
    good_texts = (
        docs.join(labels, "doc_id")
        .filter("quality = 1 AND n_chars > 1000")
        .select("text")
        .distinct()
    )
    return [" ".join(reversed(text.split())) for text in values(good_texts)[::15][:14]]


def test_each_stage_removes_its_injected_case_and_keeps_clean_documents(
    spark, tiny, clean_texts, tmp_path
):
    original, text_to_contaminate, text_to_corrupt, *body_texts, duplicated_text = (
        clean_texts
    )
    question = values(read_corpus_table(spark, tiny, "benchmark"), "text")[0]
    injected = [
        (4999, original),
        (JUNK, text_to_corrupt.replace(" ", "### ")),
        (COPY, f"{original}\nAll rights reserved"),
        (LEAK, f"{text_to_contaminate} {question}"),
        *enumerate(
            (f"{text}\nAll rights reserved" for text in body_texts), FIRST_WITH_FOOTER
        ),
        (FOOTER_ONLY, "All rights reserved\n"),
        *enumerate([duplicated_text] * 25, FIRST_OF_MANY_COPIES),
    ]
    sample = read_corpus_table(spark, tiny, "documents")
    corpus_dir = tmp_path / "corpus"
    write_table(
        sample.unionByName(documents(spark, injected + make_edge_case_rows()), True),
        corpus_dir,
        "documents",
    )
    for name in ("labels", "benchmark"):
        write_table(read_corpus_table(spark, tiny, name), corpus_dir, name)

    rows = corpus_pipeline.run(spark, corpus_dir, tmp_path / "out").collect()
    decode = brute_force.library_encoding().decode
    output_texts = {row.doc_id: decode(row.token_ids) for row in rows}
    assert not output_texts.keys() & {JUNK, COPY, LEAK, FOOTER_ONLY} and all(
        output_texts.values()
    )
    assert [
        doc_id for doc_id, text in output_texts.items() if text == duplicated_text
    ] == [FIRST_OF_MANY_COPIES]
    assert (
        output_texts[4999] == original
        and [output_texts[FIRST_WITH_FOOTER + i] for i in range(10)] == body_texts
    )
    assert all(
        row.round_trip_ok and (row.n_chars or 0) == len(decode(row.token_ids))
        for row in rows
    )
    assert not list(
        Path(spark.conf.get("spark.checkpoint.dir")).glob("corpus-stages-*")
    )


def test_stages_handle_empty_input_and_all_but_last_preserve_schema(spark, tiny):
    empty_df = read_corpus_table(spark, tiny, "documents").limit(0)
    results = [stage(spark, empty_df, tiny) for _, stage in corpus_pipeline.STAGES]
    assert all(result.collect() == [] for result in results)
    assert [result.dtypes for result in results[:-1]] == [empty_df.dtypes] * 4


def test_stages_handle_edge_case_rows_and_preserve_clashing_columns(spark, tiny):
    rows = make_edge_case_rows()
    stages = dict(corpus_pipeline.STAGES)
    futures = run_concurrently(
        lambda name: stages[name](spark, documents(spark, rows), tiny).collect(), stages
    )
    results = [future.result() for future in futures.values()]
    assert all(
        row[name] == "theirs"
        for result in results
        for row in result
        for name in set(CLASHING_COLUMNS) - {"n_tokens"}
    )
    quality_filtered, line_filtered, deduped, decontaminated = (
        [row[:2] for row in result] for result in results[:-1]
    )
    assert quality_filtered and all(
        quality_filtered.count(row) == rows.count(row) for row in quality_filtered
    )
    assert_same_rows(
        line_filtered,
        [row for row in rows if (row[1] or "").strip(brute_force.WHITE_SPACE)],
    )
    assert sorted(brute_force.simhash(text) for _, text in deduped) == sorted(
        {brute_force.simhash(t) for _, t in rows}
    )
    assert_same_rows(decontaminated, rows)
    encoded = [
        (doc_id, brute_force.library_encoding().encode_ordinary(text or ""), True)
        for doc_id, text in rows
    ]
    assert_same_rows(
        [(row.doc_id, row.token_ids, row.round_trip_ok) for row in results[-1]], encoded
    )
