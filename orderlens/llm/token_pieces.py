"""Tokenise documents with a byte-level BPE file from the tokenizers library, and split long documents into pieces.

Such a tokenizer never merges whitespace with a preceding non-whitespace character, or punctuation with a preceding
letter. A text's token ids are therefore the concatenated ids of its words, each including its leading whitespace.
Workers cache the ids per word and call the tokenizer only on cache misses, which are rare in prose. No shuffle is needed.
"""

import json
from collections.abc import Iterator
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from orderlens.llm.columns import utf8_bytes
from orderlens.llm.kernels.arrays import (
    binary_array,
    binary_contents,
    expand_ranges,
    lengths_to_offsets,
    batch_slices,
)
from orderlens.llm.kernels.text_blocks import TextBlock, iter_text_blocks
from orderlens.llm.kernels.unicode_tables import WHITE_SPACE
from orderlens.sources.folders import PathLike

ID_TYPE = np.dtype("<u4")
BLOCK_BYTES = 2 << 20
WORD_BATCH_BYTES = 32 << 10
CACHE_BYTES = 96 << 20
CACHE_ENTRY_BYTES = 130

WHITESPACE_CHARS = frozenset(map(chr, WHITE_SPACE))
PUNCTUATION = ",.:;!?"
_IS_PUNCTUATION, _IS_LETTER = (
    np.isin(np.arange(256), list(chars.encode()))
    for chars in (PUNCTUATION, ascii_letters)
)


def _find_word_starts(data: np.ndarray, start: int, end: int) -> np.ndarray:
    """Return the offsets of word boundaries in ``[start, end)``.

    A boundary is a space or line feed not preceded by whitespace, or punctuation preceded by an ASCII letter.
    """
    window = data[start:end]
    space_offsets = start + np.flatnonzero((window == ord(" ")) | (window == ord("\n")))
    preceding = np.zeros(len(space_offsets), np.int32)
    follows_space = np.zeros(len(space_offsets), bool)
    for length in (1, 2, 3):
        preceding |= data.take(space_offsets - length, mode="clip").astype(
            np.int32
        ) << 8 * (length - 1)
        space_codes = [
            int.from_bytes(space, "big")
            for space in map(str.encode, WHITESPACE_CHARS)
            if len(space) == length
        ]
        follows_space |= np.isin(preceding, space_codes)
    punctuation_offsets = start + np.flatnonzero(_IS_PUNCTUATION[window])
    return np.append(
        space_offsets[~follows_space],
        punctuation_offsets[_IS_LETTER[data[punctuation_offsets - 1]]],
    )


class WordEncoder:
    """A tokenizer with a size-bounded cache of packed token ids per word."""

    def __init__(self, definition: str, special_as_text: bool):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = special_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # A byte-level vocabulary represents each byte as one character.
        token_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            token_lengths[token_id] = len(added_token.content.encode())
        self._token_bytes = np.zeros(max(token_lengths) + 1, np.int64)
        self._token_bytes[list(token_lengths)] = list(token_lengths.values())
        self._known, self._bytes = {}, 0

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of a block's texts, and each text's offset into them."""
        id_chunks = [np.empty(0, ID_TYPE)]
        id_offsets = np.zeros(len(block.offsets), np.int64)
        cursor = 0
        for start in range(0, len(block.data), BLOCK_BYTES):
            end = start + BLOCK_BYTES
            text_bounds = block.offsets[
                (block.offsets >= cursor) & (block.offsets <= end)
            ]
            word_bounds = np.sort(
                np.concatenate(
                    [[cursor], _find_word_starts(block.data, start, end), text_bounds]
                ),
                kind="stable",
            )
            words = binary_array(
                block.data[cursor : word_bounds[-1]], word_bounds - cursor
            ).dictionary_encode()
            ids, word_offsets = binary_contents(
                self._look_up(words.dictionary).take(words.indices), ID_TYPE
            )
            id_offsets += word_offsets.take(
                np.searchsorted(word_bounds, block.offsets), mode="clip"
            )
            id_chunks.append(ids)
            cursor = word_bounds[-1]
        return np.concatenate(id_chunks), id_offsets

    def _look_up(self, words: pa.Array) -> pa.Array:
        # Evict in LIFO order, since the most recently added words tend to be the rarest.
        while self._bytes > CACHE_BYTES:
            word, ids = self._known.popitem()
            self._bytes -= CACHE_ENTRY_BYTES + len(word) + len(ids)
        cached_ids = pa.array(
            list(map(self._known.get, words.to_numpy(zero_copy_only=False))),
            pa.large_binary(),
        )
        misses = (
            words.filter(cached_ids.is_null()).to_numpy(zero_copy_only=False).tolist()
        )
        for batch_slice in batch_slices(
            lengths_to_offsets(list(map(len, misses))), WORD_BATCH_BYTES
        ):
            self._learn(misses[batch_slice])
        return pc.replace_with_mask(
            cached_ids,
            cached_ids.is_null(),
            pa.array(map(self._known.get, misses), cached_ids.type),
        )

    def _learn(self, words: list[bytes]) -> None:
        """Tokenise ``words`` and cache their ids.

        The tokenizer is faster on one text than on many, so words are concatenated where it is safe to do so.
        """
        texts = {word: word.decode(errors="replace") for word in words}
        joinable_words = [
            word
            for word, text in texts.items()
            if text[:1] == " " and text[-1] not in WHITESPACE_CHARS
        ]
        joinable_texts = list(map(texts.pop, joinable_words))
        inputs = ["".join(joinable_texts), *texts.values()]
        (encoded,) = self._tokenizer.encode_batch_fast(
            [inputs], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoded.ids, ID_TYPE)
        word_offsets = lengths_to_offsets(
            [len(text.encode()) for text in (*joinable_texts, *texts.values())]
        )
        packed = binary_array(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._token_bytes.take(ids)), word_offsets
            ),
        )
        self._known.update(
            zip(
                (*joinable_words, *texts),
                packed.to_numpy(zero_copy_only=False),
                strict=True,
            )
        )
        self._bytes += (
            CACHE_ENTRY_BYTES * len(words) + sum(map(len, words)) + ids.nbytes
        )


def read_tokenizer_definition(path: PathLike) -> str:
    """Read a tokenizer's JSON and validate that it supports word-by-word encoding.

    The file is read on the driver, so executors do not need access to it.
    """
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    crosses_word_boundary = [
        token["lstrip"]
        or token["rstrip"]
        or not WHITESPACE_CHARS.union(PUNCTUATION).isdisjoint(token["content"])
        for token in config["added_tokens"]
    ]
    if config["normalizer"] or not is_plain_byte_level or any(crosses_word_boundary):
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    return definition


def _split_into_pieces(
    ids: np.ndarray, offsets: np.ndarray, max_tokens: int
) -> tuple[np.ndarray, dict[str, np.ndarray | pa.Array]]:
    """Split non-empty documents into pieces, returning each piece's document index and output columns."""
    doc_lengths = np.diff(offsets)
    n_pieces = -(-doc_lengths // max_tokens)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    piece_idx = expand_ranges(0, n_pieces)
    end = doc_lengths[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * max_tokens
    start = np.maximum(end - max_tokens, 0)
    packed = binary_array(ids, lengths_to_offsets(end - start))
    return doc_idx, {
        "piece": piece_idx.astype(np.int32),
        "start": start,
        "length": end - start,
        "ids": packed,
    }


def tokenize_into_pieces(
    docs: DataFrame,
    definition: str,
    max_tokens: int,
    eos_id: int,
    special_as_text: bool = False,
) -> DataFrame:
    """Tokenise each ``text`` of ``docs`` in full, append ``eos_id``, and split documents longer than ``max_tokens``.

    Returns one row per piece: ``doc_id``, the zero-based ``piece`` index, its ``start`` token offset in the document,
    ``length``, and ``ids`` packed as little-endian unsigned 32-bit integers. Only a document's first piece can be
    shorter than ``max_tokens``. Text that matches a special token is encoded as that token, as in the tokenizers
    library, unless ``special_as_text`` is set.

    A null or empty text yields one piece containing only ``eos_id``. Rows are processed independently, so ``doc_id``
    may be null, duplicated or of any type. A very long text is encoded in chunks and uses less than ten times its size
    in memory, provided it contains whitespace; a single word is always passed to the tokenizer whole.
    """
    if max_tokens < 1:
        raise ValueError("a piece must hold at least one token")
    # Python workers reuse broadcast values across tasks, so an encoder stored in this dict is reused too.
    state_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        worker_state = state_broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = WordEncoder(
                worker_state["definition"], special_as_text
            )
        for batch in batches:
            for block in iter_text_blocks(batch["text"], BLOCK_BYTES):
                ids, offsets = worker_state["encoder"].encode(block)
                ids = np.insert(ids, offsets[1:], eos_id)
                doc_idx, columns = _split_into_pieces(
                    ids, offsets + np.arange(len(offsets)), max_tokens
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][block.rows].take(doc_idx), **columns}
                )

    texts = docs.select(col("doc_id"), utf8_bytes().alias("text"))
    doc_id_type = texts.schema[0].dataType.simpleString()
    return texts.mapInArrow(
        tokenize_partition,
        f"doc_id {doc_id_type}, piece int, start long, length long, ids binary",
    )
