import os
import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from orderlens.llm import token_pieces as tokenising
from orderlens.llm.packing import assemble_sequences, pack, plan_slots
from orderlens.llm.queries import PACKING_TOKENIZER_FILE
from orderlens.llm.token_pieces import (
    WordEncoder,
    read_tokenizer_definition,
    tokenize_into_pieces,
)
from orderlens.sources.tables import create_small_df
from tests.llm import brute_force
from tests.llm.rows import (
    documents,
    make_edge_case_rows,
    make_text_block,
    make_prose,
    with_clashing_columns,
    measure_peak_memory,
)
from tests.support import assert_same_rows, settings, values


@pytest.fixture(scope="module")
def definition() -> str:
    return read_tokenizer_definition(
        os.path.join(os.environ["TOKENIZER_DIR"], PACKING_TOKENIZER_FILE)
    )


@examples(deadline=None, database=None)
@given(st.lists(st.integers(1, 24), max_size=120), st.integers(24, 60))
def test_histogram_plan_matches_per_piece_best_fit(lengths, capacity):
    ranks, placements = Counter(), []
    for slots in plan_slots(Counter(lengths), capacity):
        assert slots.first_rank == ranks[slots.length]
        ranks[slots.length] = slots.end_rank
        for sequence, slot in (
            divmod(i, slots.per_sequence)
            for i in range(slots.end_rank - slots.first_rank)
        ):
            placements.append(
                (
                    slots.first_sequence + sequence,
                    slots.first_offset + slot * slots.length,
                    slots.length,
                )
            )
    assert ranks == Counter(lengths)
    assert brute_force.sequence_loads(placements) == brute_force.best_fit_loads(
        lengths, capacity
    )


def test_plan_stays_small_for_a_trillion_pieces():
    rng = random.Random(0)
    assert (
        len(
            plan_slots(
                {length: rng.randrange(2 * 10**9) for length in range(1, 1025)}, 1024
            )
        )
        < 5000
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        plan_slots({length: 1}, 8)


@pytest.mark.parametrize("special_as_text", [False, True])
def test_word_encoder_matches_reference_tokenizer(
    definition, monkeypatch, special_as_text
):
    monkeypatch.setattr(tokenising, "BLOCK_BYTES", 61)
    monkeypatch.setattr(tokenising, "CACHE_BYTES", 50_000)
    spaces = [
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    ] + ["᠎", "​", "﻿"]
    fragments = (
        [" ", "\n"] * 12
        + spaces
        + ["a", "à", "'s", "'", "1", ".", "。", "😀", "\x00", "<|endoftext|>"] * 3
    )
    rng = random.Random(0)
    texts = [
        "",
        "x" * 500,
        *("".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3000)),
        "",
    ]
    ids, offsets = WordEncoder(definition, special_as_text).encode(
        make_text_block(*texts)
    )
    reference_tokenizer = brute_force.library_tokenizer(special_as_text)
    for text, start, end in zip(texts, offsets[:-1], offsets[1:], strict=True):
        assert (
            ids[start:end].tolist()
            == reference_tokenizer.encode(text, add_special_tokens=False).ids
        ), repr(text)


def test_long_text_is_fully_encoded_in_bounded_memory(definition):
    passage = " " + make_prose(1, 1000)
    encoder = WordEncoder(definition, False)
    block = make_text_block(passage * 5000)
    (ids, _), peak_bytes = measure_peak_memory(lambda: encoder.encode(block))
    assert (
        ids.reshape(5000, -1) == brute_force.library_tokenizer().encode(passage).ids
    ).all()
    assert peak_bytes < 5 * len(block.data)


def test_edge_case_documents_are_split_packed_and_assembled_without_token_loss(
    spark, definition
):
    boundary_rows = [
        (length, "a" + " a" * (length - 2)) for length in (63, 64, 65, 128, 129)
    ]
    rows = (
        [(200 + seed, make_prose(seed, seed % 50)) for seed in range(120)]
        + boundary_rows
        + make_edge_case_rows()
    )
    packed_df = pack(
        tokenize_into_pieces(documents(spark, rows), definition, 64, 2), 64
    )
    pieces = packed_df.collect()
    assert_same_rows(
        [piece[:5] for piece in pieces], brute_force.token_pieces(rows, 64)
    )
    loads = brute_force.sequence_loads(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    )
    assert loads == brute_force.best_fit_loads((piece.length for piece in pieces), 64)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(len(row.ids) // 4 for row in sequences.values()) == loads
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert (
            piece.offset,
            piece.length,
            piece.doc_id,
            piece.piece,
        ) in sequence.segments


def test_packing_is_independent_of_partitioning_and_balances_skewed_lengths(spark):
    length_expr = "if(id % 2 = 0, 16, 1 + id % 13) AS length"
    pieces_df = spark.range(3000).selectExpr(
        "'page/' || id AS doc_id", "0 AS piece", length_expr, "'theirs' AS offset"
    )
    packed_df = pack(with_clashing_columns(pieces_df), 16)
    assert set(values(packed_df, "rank", "row", "count")) == {("theirs",) * 3}
    spark_conf = {
        "spark.sql.shuffle.partitions": 20,
        "spark.sql.adaptive.enabled": False,
    }
    with settings(spark, spark_conf):
        repacked_df = pack(pieces_df.repartition(3), 16)
        assert values(repacked_df, "doc_id", "sequence_id", "offset") == values(
            packed_df, "doc_id", "sequence_id", "offset"
        )
        assert (
            max(Counter(values(repacked_df.select(spark_partition_id()))).values())
            < 3000 / 8
        )


def test_empty_input_returns_no_pieces_or_sequences(spark, definition):
    packed_df = pack(
        tokenize_into_pieces(
            create_small_df(spark, [], "doc_id string, text string"), definition, 64, 2
        )
    )
    assert packed_df.collect() == assemble_sequences(packed_df).collect() == []


def test_rejects_tokenizer_that_is_not_plain_byte_level():
    with pytest.raises(ValueError, match="plain byte-level"):
        read_tokenizer_definition(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
