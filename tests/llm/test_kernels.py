"""Test executor-side array kernels against brute-force and library references on generated adversarial input."""

import os

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.llm.bpe import read_ranks
from orderlens.llm.components import contract_edges
from orderlens.llm.kernels import byte_cnn
from orderlens.llm.kernels.anchors import anchor_runs
from orderlens.llm.kernels.arrays import binary_array, binary_contents, merge_spans
from orderlens.llm.kernels.cuckoo import CuckooFilter, ShardedFilter
from orderlens.llm.kernels.fm_index import NO_SYMBOL, FMIndex
from orderlens.llm.kernels.pair_merging import TOKEN_ID_DTYPE, PairMerger
from orderlens.llm.kernels.pretokenizer import Pretokenizer
from orderlens.llm.kernels.run_length_index import RunLengthIndex
from orderlens.llm.kernels.suffix_arrays import suffix_array
from orderlens.llm.kernels.text_blocks import decode_utf8, iter_text_blocks
from orderlens.llm.kernels.unicode_tables import WHITE_SPACE, letter_mask, numbers
from orderlens.llm.queries import VOCABULARY_FILE
from tests.llm import brute_force

deterministic_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)

TRICKY_PIECES = [*"''' \n\t 　\x1c\x00stmdSx1²!é中😀", "re", "ve", "ll", "  "]
tricky_texts = st.lists(
    st.lists(st.sampled_from(TRICKY_PIECES), max_size=20).map("".join),
    min_size=1,
    max_size=5,
)


def passages(least: int = 0) -> st.SearchStrategy[list[bytes]]:
    passage = st.lists(st.sampled_from(b"ab\x00\xff"), min_size=least, max_size=60).map(
        bytes
    )
    return st.lists(passage, min_size=1, max_size=4)


@pytest.fixture(scope="module")
def pretokenizer() -> Pretokenizer:
    return Pretokenizer()


@pytest.fixture(scope="module")
def merger() -> PairMerger:
    return PairMerger(
        read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    )


def test_text_blocks_batch_by_size_without_splitting_texts():
    texts = pa.array([b"skipped", b"ab", b"", b"cd", b"longer than the limit", b"e"])[
        1:
    ]
    blocks = [
        binary_array(block.data, block.offsets).to_pylist()
        for block in iter_text_blocks(texts, 4)
    ]
    assert blocks == [[b"ab", b"", b"cd"], [b"longer than the limit"], [b"e"]]


@deterministic_settings
@given(st.lists(st.text(), min_size=1))
def test_decode_utf8_returns_code_points(texts):
    (block,) = iter_text_blocks(pa.array(texts))
    assert decode_utf8(block).points.tolist() == list(map(ord, "".join(texts)))


def test_merges_overlapping_and_adjacent_spans():
    starts, ends = merge_spans(np.array([9, 0, 1, 4]), np.array([10, 4, 2, 6]))
    assert (starts.tolist(), ends.tolist()) == ([0, 9], [6, 10])


@deterministic_settings
@given(tricky_texts)
def test_pretokenizer_matches_split_regex(pretokenizer, texts):
    (block,) = iter_text_blocks(pa.array(texts))
    pieces = (
        binary_array(block.data, pretokenizer.piece_offsets(block))
        .cast(pa.string())
        .to_pylist()
    )
    assert pieces == [
        piece
        for text in texts
        for piece in regex.findall(brute_force.SPLIT_PATTERN, text)
    ]


def test_character_classes_match_tiktoken():
    all_chars = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    classes = {
        r"\p{L}": letter_mask().nonzero()[0],
        r"\p{N}": numbers().nonzero()[0],
        r"\s": WHITE_SPACE,
    }
    for pattern, code_points in classes.items():
        encoding = tiktoken.Encoding(
            "classes", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        assert list(
            map(ord, bytes(encoding.encode_ordinary(all_chars)).decode())
        ) == list(code_points)


@deterministic_settings
@given(
    st.lists(
        st.builds(str.__mul__, st.text("aeinorst中é", min_size=1), st.integers(1, 9))
    )
)
def test_pair_merging_matches_tiktoken(merger, words):
    merged = [
        np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()
        for ids in merger.merge([word.encode() for word in words])
    ]
    assert merged == list(map(brute_force.library_encoding().encode_ordinary, words))


@deterministic_settings
@given(st.lists(st.sampled_from([1, 1, 2, 70_000]), max_size=40), st.integers(1, 6))
def test_suffix_array_matches_naive_sort(pattern, n_repeats):
    text = pattern * n_repeats + [0]
    assert suffix_array(np.array(text, np.int32)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_suffix_array_handles_text_too_long_for_packed_keys():
    text = np.append(
        np.random.default_rng(0).integers(1, 200, 2_200_000, np.uint8), np.uint8(0)
    )
    text[-3001:-1] = text[:3000]
    order, data = suffix_array(text), text.tobytes()
    repeated = order[(order < 3000) | (order >= len(text) - 3001)].tolist()
    assert repeated == sorted(repeated, key=lambda start: data[start : start + 3100])


@deterministic_settings
@given(
    st.lists(st.integers(1, 3), max_size=90),
    st.lists(st.lists(st.integers(1, 3), min_size=1, max_size=4)),
)
def test_fm_index_finds_all_occurrences(text, phrases):
    text = [3, *text, 0]
    padded = np.array(
        [[NO_SYMBOL] * (4 - len(phrase)) + phrase for phrase in phrases], np.int32
    ).reshape(-1, 4)
    expected = [
        (phrase_index, start)
        for phrase_index, phrase in enumerate(phrases)
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]
    assert (
        sorted(zip(*FMIndex(np.array(text, np.int32)).find(padded), strict=True))
        == expected
    )


@deterministic_settings
@given(passages(), passages(), st.integers(2, 9))
def test_matching_statistics_return_longest_match_lengths(sources, patterns, limit):
    index = RunLengthIndex(*binary_contents(pa.array(sources)), limit)
    expected = [
        max(
            length
            for length in range(len(window) + 1)
            if any(window[:length] in source for source in sources)
        )
        for pattern in patterns
        for window in (pattern[start : start + limit] for start in range(len(pattern)))
    ]
    assert (
        index.matching_statistics(*binary_contents(pa.array(patterns))).tolist()
        == expected
    )


def test_matching_statistics_with_every_byte_value():
    index = RunLengthIndex(*binary_contents(pa.array([bytes(range(256))])), 3)
    assert index.matching_statistics(
        *binary_contents(pa.array([b"\xfd\xfe\xff\x00\x01"]))
    ).tolist() == [3, 2, 1, 2, 1]


@deterministic_settings
@given(passages(least=6), st.integers(1, 6))
def test_each_window_has_one_content_defined_anchor(texts, anchor_bytes):
    runs = zip(*anchor_runs(pa.array(texts), 6, anchor_bytes, seed=0), strict=True)
    windows = [
        (row, start, anchor)
        for row, first, end, anchor in runs
        for start in range(first, end)
    ]
    expected_positions = [
        (row, start) for row, text in enumerate(texts) for start in range(len(text) - 5)
    ]
    assert [window[:2] for window in windows] == expected_positions
    window_anchor_pairs = {
        (texts[row][start : start + 6], anchor) for row, start, anchor in windows
    }
    assert len(window_anchor_pairs) == len(dict(window_anchor_pairs))


def test_cuckoo_filter_supports_lookup_and_delete_with_few_false_positives():
    retained_keys, deleted_keys, unseen_keys = np.random.default_rng(0).integers(
        -(2**63), 2**63 - 1, (3, 6500)
    )
    cuckoo = CuckooFilter.holding(np.append(retained_keys, deleted_keys))
    cuckoo.delete(deleted_keys)
    shards = ShardedFilter([CuckooFilter().to_bytes(), cuckoo.to_bytes()])
    assert (
        shards.may_hold(1, retained_keys).all()
        and not shards.may_hold(0, retained_keys).any()
    )
    assert shards.may_hold(1, np.append(deleted_keys, unseen_keys)).sum() <= 5
    assert not CuckooFilter().insert(retained_keys)


@deterministic_settings
@given(st.lists(st.tuples(st.integers(-9, 20), st.integers(-9, 20))))
def test_contract_edges_maps_nodes_to_component_minimum(edges):
    roots = brute_force.components({node for edge in edges for node in edge}, edges)
    actual = dict(
        zip(*contract_edges(*np.array(edges, np.int64).reshape(-1, 2).T), strict=True)
    )
    assert actual == {node: root for node, root in roots.items() if node != root}


def test_byte_cnn_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = byte_cnn.Weights(
        *(
            rng.normal(0, 0.3, layer.shape)
            for layer in byte_cnn.initialize_weights(rng, 0)
        )
    )
    data = rng.integers(0, 256, 4 * byte_cnn.CHUNK_STRIDE, np.uint8)
    labels = np.array([0.0, 1.0])
    offsets = np.array([0, 2, 4]) * byte_cnn.CHUNK_STRIDE
    chunks = byte_cnn.read_chunks(
        data, np.arange(4) * byte_cnn.CHUNK_STRIDE, np.repeat(offsets[1:], 2)
    )

    def loss(**overrides: np.ndarray) -> float:
        return -np.log(
            np.abs(
                1
                - labels
                - byte_cnn.score_texts(weights._replace(**overrides), data, offsets)
            )
        ).mean()

    for name, layer, gradient in zip(
        weights._fields, weights, byte_cnn.loss_gradients(weights, chunks, labels)
    ):
        step = rng.normal(0, 1e-7, layer.shape)
        loss_delta = (loss(**{name: layer + step}) - loss(**{name: layer - step})) / 2
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-4, abs=0)
