import os
import random
from itertools import accumulate

import pytest
from pyspark.errors import PythonException

from orderlens.llm import bpe
from orderlens.llm.bpe import Tokenizer, read_ranks
from orderlens.llm.queries import VOCABULARY_FILE, load_multilingual_tokenizer
from orderlens.sources.tables import create_small_df
from tests.llm.brute_force import library_encoding
from tests.llm.rows import (
    documents,
    make_edge_case_rows,
    make_text_block,
    make_prose,
    measure_peak_memory,
)
from tests.support import final_plan, values

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def toy() -> Tokenizer:
    return Tokenizer(SINGLE_BYTES | {b"ab": 256, b"xyz": 300})


@pytest.mark.parametrize("file_name", [VOCABULARY_FILE, "byte_bpe_50k.tiktoken"])
def test_edge_case_rows_match_tiktoken_ids_and_offsets_and_round_trip(spark, file_name):
    tokenizer = Tokenizer(
        read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], file_name))
    )
    rows = [*make_edge_case_rows(), (1, "a" * 20_001), (2, "=" * 33 + " " * 3000 + "x")]
    actual = tokenizer.decode(tokenizer.encode(documents(spark, rows))).collect()
    encoding = library_encoding(file_name)
    assert [(row.doc_id, row.text) for row in actual] == rows
    for row in actual:
        ids = encoding.encode_ordinary(row.text or "")
        assert (row.token_ids, row.n_tokens, row.decoded) == (
            ids,
            len(ids),
            (row.text or "").encode(),
        )
        assert (
            row.token_offsets
            == list(accumulate(map(len, encoding.decode_tokens_bytes(ids)), initial=0))[
                :-1
            ]
        )


def test_token_ids_are_independent_of_chunk_boundaries(monkeypatch):
    tokenizer = load_multilingual_tokenizer()
    rng = random.Random(0)
    fragments = [
        " ",
        "  ",
        "\n",
        "\u3000",
        "'",
        "'ll",
        "'s",
        "r",
        "e",
        "é",
        "中",
        "😀",
        "1",
        "!",
        "long" * 20,
    ]
    text = "".join(rng.choices(fragments, k=1500))
    for chunk_bytes in (5, 16, 23):
        monkeypatch.setattr(bpe, "BLOCK_BYTES", chunk_bytes)
        assert tokenizer._encode(make_text_block(text))[
            0
        ].tolist() == library_encoding().encode_ordinary(text)


def test_encoding_64_mb_text_uses_memory_bounded_by_output_size():
    tokenizer = load_multilingual_tokenizer()
    passage = " " + make_prose(1, 1000)
    block = make_text_block(passage * 10_600)
    (ids, _), peak = measure_peak_memory(lambda: tokenizer._encode(block))
    assert (
        ids.reshape(10_600, -1) == library_encoding().encode_ordinary(passage)
    ).all()
    assert len(block.data) > 64 << 20 and peak < 2 * ids.nbytes + (32 << 20)


def test_piece_in_vocabulary_is_encoded_without_intermediate_merges(spark, toy):
    encoded = toy.encode(documents(spark, [(1, "xyz"), (2, "xyzab")]))
    assert values(encoded, "doc_id", "token_ids") == [(1, [300]), (2, [*b"xyz", 256])]
    assert final_plan(encoded).count("over_blocks") == 1


def test_malformed_utf8_round_trips(spark, toy):
    # Synthetic byte sequences that are deliberately invalid UTF-8.
    malformed = [b"\x80\x80a", b"ab\xe4\xb8", b"\xad\xff \xf4\x90\x80\x80\xc3"]
    docs = create_small_df(spark, zip(malformed), "raw binary").selectExpr(
        "string(raw) AS text"
    )
    assert values(toy.encode(docs, ["decoded"]), "decoded") == sorted(malformed)


def test_decode_handles_empty_input_and_rejects_unknown_ids(spark, toy):
    assert toy.decode(toy.encode(documents(spark, []))).collect() == []
    assert values(
        toy.decode(create_small_df(spark, [(None,), ([],)], "token_ids array<int>")),
        "decoded",
    ) == [b"", b""]
    with pytest.raises(PythonException, match="not in the vocabulary"):
        toy.decode(create_small_df(spark, [([299],)], "token_ids array<int>")).collect()


@pytest.mark.parametrize("ranks", [{b"a": 0}, SINGLE_BYTES | {b"ab": 0}])
def test_rejects_invalid_vocabulary(ranks):
    with pytest.raises(ValueError):
        Tokenizer(ranks)
