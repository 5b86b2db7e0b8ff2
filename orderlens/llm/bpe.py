"""Byte-level BPE encoding and decoding, producing the same token ids as tiktoken for ordinary text.

Each text block is split into pieces with vectorised operations (``kernels.pretokenizer``). Only distinct pieces are
looked up in the per-task cache, and only cache misses go through BPE merging. No shuffle is required.
"""

import base64
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from orderlens.llm.columns import map_text_blocks, with_struct_fields
from orderlens.llm.kernels.arrays import (
    binary_array,
    binary_contents,
    list_array,
    lengths_to_offsets,
    struct_array,
)
from orderlens.llm.kernels.pair_merging import TOKEN_ID_DTYPE, PairMerger
from orderlens.llm.kernels.pretokenizer import Pretokenizer
from orderlens.llm.kernels.text_blocks import BLOCK_BYTES, TextBlock, single_text_block
from orderlens.sources.folders import PathLike

CACHE_BYTES = 96 << 20
CACHE_ENTRY_BYTES = 130
# A chunk boundary can split a character and hide the pattern's two-character lookahead, affecting this many pieces.
UNSTABLE_TAIL_PIECES = 4

OUTPUT_TYPES = {
    "n_tokens": "long",
    "token_ids": "array<int>",
    "token_offsets": "array<int>",
    "packed_ids": "binary",
    "decoded": "binary",
}


def read_ranks(path: PathLike) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file with one Base64 token and its rank per line. Executors do not need access to it."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class _PieceCache:
    """Per-task cache mapping pieces to packed token ids. Cleared when it exceeds ``CACHE_BYTES``."""

    def __init__(self, merger: PairMerger):
        self._merger = merger
        self._known = {}
        self._bytes = 0

    def look_up(self, pieces: list[bytes]) -> list[bytes]:
        if self._bytes > CACHE_BYTES:
            self._known, self._bytes = {}, 0
        cached = list(map(self._known.get, pieces))
        misses = [
            piece for piece, ids in zip(pieces, cached, strict=True) if ids is None
        ]
        merged = self._merger.merge(misses)
        self._known.update(zip(misses, merged, strict=True))
        self._bytes += CACHE_ENTRY_BYTES * len(misses) + sum(map(len, misses + merged))
        merged_iter = iter(merged)
        return [ids or next(merged_iter) for ids in cached]


class Tokenizer:
    """Byte-level BPE tokenizer. The vocabulary must have unique ranks and contain all 256 single-byte tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold every single byte")
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        if len(tokens_by_rank) != len(ranks):
            raise ValueError("two tokens have the same rank")
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.large_binary(),
        )
        self._pretokenizer = Pretokenizer()
        self._cache = _PieceCache(PairMerger(ranks))

    def encode(
        self,
        docs: DataFrame,
        outputs: Sequence[str] = ("n_tokens", "token_ids", "token_offsets"),
    ) -> DataFrame:
        """Tokenise ``text`` without truncation and add the columns requested in ``outputs``:

        - ``n_tokens`` and ``token_ids``;
        - ``token_offsets``, the byte offset of each token in the text;
        - ``packed_ids``, the ids as little-endian unsigned 32-bit integers, the format training loaders memory-map;
        - ``decoded``, the decoded bytes, for verifying the round trip without a second pass.

        Null or empty text produces no tokens. Special tokens are encoded as ordinary text. Rows are independent, so
        document ids may be null or duplicated. Very long texts are encoded in chunks, using little memory beyond
        the output.
        """

        def encode_block(block: TextBlock) -> pa.StructArray:
            ids, offsets = self._encode(block)
            decoded, token_starts = self._decode(ids)
            token_counts = np.diff(offsets)
            field_builders = {
                "n_tokens": lambda: token_counts,
                "token_ids": lambda: list_array(ids.astype(np.int32), offsets),
                "token_offsets": lambda: list_array(
                    (
                        token_starts[:-1] - np.repeat(block.offsets[:-1], token_counts)
                    ).astype(np.int32),
                    offsets,
                ),
                "packed_ids": lambda: binary_array(ids, offsets),
                "decoded": lambda: binary_array(decoded, token_starts[offsets]),
            }
            return struct_array(**{name: field_builders[name]() for name in outputs})

        result_type = ", ".join(f"{name} {OUTPUT_TYPES[name]}" for name in outputs)
        return with_struct_fields(
            docs, map_text_blocks(encode_block, result_type), outputs
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into ``decoded``. A null list gives empty bytes; a null or unknown id fails the job."""

        @arrow_udf("binary")
        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                decoded, token_starts = self._decode(id_lists.flatten())
                yield binary_array(
                    decoded,
                    token_starts[
                        lengths_to_offsets(
                            id_lists.value_lengths().fill_null(0).to_numpy()
                        )
                    ],
                )

        return df.withColumn("decoded", decode_ids("token_ids"))

    def _encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return a block's concatenated token ids and each text's offset into them."""
        if len(block.data) > BLOCK_BYTES and len(block.offsets) == 2:
            ids = np.concatenate(list(self._encode_in_stretches(block.data)))
            return ids, np.array([0, len(ids)])
        piece_offsets = self._pretokenizer.piece_offsets(block)
        ids, id_offsets = self._encode_pieces(block.data, piece_offsets)
        return ids, id_offsets[np.searchsorted(piece_offsets, block.offsets)]

    def _encode_in_stretches(self, remaining: np.ndarray) -> Iterator[np.ndarray]:
        """Encode one long text in chunks. The pattern has no lookbehind, so a chunk can start at any piece boundary."""
        chunk_bytes = BLOCK_BYTES
        while len(remaining):
            piece_offsets = self._pretokenizer.piece_offsets(
                single_text_block(remaining[:chunk_bytes])
            )
            stable_offsets = (
                piece_offsets
                if chunk_bytes >= len(remaining)
                else piece_offsets[:-UNSTABLE_TAIL_PIECES]
            )
            if len(stable_offsets) < 2:
                chunk_bytes *= 2
                continue
            yield self._encode_pieces(remaining[: stable_offsets[-1]], stable_offsets)[
                0
            ]
            remaining = remaining[stable_offsets[-1] :]
            chunk_bytes = BLOCK_BYTES

    def _encode_pieces(
        self, data: np.ndarray, piece_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        pieces = binary_array(data, piece_offsets).dictionary_encode()
        distinct_pieces = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed_ids = pa.array(self._cache.look_up(distinct_pieces), pa.large_binary())
        return binary_contents(packed_ids.take(pieces.indices), TOKEN_ID_DTYPE)

    def _decode(self, ids: np.ndarray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token bytes and each token's offset."""
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise ValueError("a token id is null or not in the vocabulary")
        return binary_contents(tokens)
