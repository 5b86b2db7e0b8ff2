"""Byte-pair encoding (BPE): merge the lowest-ranked adjacent pair, leftmost first, until no pair forms a token."""

import heapq
from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from orderlens.llm.kernels.arrays import (
    binary_array,
    binary_contents,
    expand_ranges,
    lengths_to_offsets,
)

TOKEN_ID_DTYPE = "<u4"
NO_TOKEN = np.iinfo(np.int32).max

# The vectorized path rescans a piece after every merge, so it is only faster for short pieces.
SHORT_PIECE_BYTES = 32


class PairMerger:
    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = dict(ranks)
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs, self._joins = np.array(
            [*sorted(merges.items()), (np.iinfo(np.int64).max, NO_TOKEN)]
        ).T.copy()
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._byte_joins = self._join(self._byte_ids[:, None], self._byte_ids).astype(
            np.int32
        )

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Encode each non-empty piece as packed token ids. A piece in the vocabulary maps directly to its token."""
        data, offsets = binary_contents(pa.array(pieces, pa.large_binary()))
        starts, lengths = offsets[:-1], np.diff(offsets)
        # Each piece's token ids are written starting at its byte offset.
        ids = np.empty(len(data), TOKEN_ID_DTYPE)
        n_ids = np.ones(len(pieces), np.int64)
        ids[starts] = [self._ranks.get(piece, NO_TOKEN) for piece in pieces]
        lengths[ids[starts] != NO_TOKEN] = 0

        for index in np.flatnonzero(lengths > SHORT_PIECE_BYTES):
            merged = self._merge_long(pieces[index])
            ids[starts[index] : starts[index] + len(merged)], n_ids[index] = (
                merged,
                len(merged),
            )

        # Batch pieces by part count. Each merge removes one part, which moves the piece into the next pass's matrix.
        active = np.empty(0, np.int64)
        parts = merges = np.empty((0, SHORT_PIECE_BYTES), np.int32)
        for width in range(SHORT_PIECE_BYTES, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            raw = data.take(
                starts[new_indices, None] + np.arange(width + 1), mode="clip"
            )
            active = np.append(active, new_indices)
            parts = np.vstack([parts, self._byte_ids.take(raw[:, :-1])])
            merges = np.vstack([merges, self._byte_joins[raw[:, :-1], raw[:, 1:]]])
            merges[:, -1] = NO_TOKEN
            positions = merges.argmin(axis=1)
            is_done = merges[np.arange(len(merges)), positions] == NO_TOKEN
            (
                ids[starts[active[is_done], None] + np.arange(width)],
                n_ids[active[is_done]],
            ) = (parts[is_done], width)
            active = active[~is_done]
            parts, merges = self._join_at(
                parts[~is_done], merges[~is_done], positions[~is_done]
            )
        packed = binary_array(
            ids[expand_ranges(starts, n_ids)], lengths_to_offsets(n_ids)
        )
        return packed.to_numpy(zero_copy_only=False).tolist()

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs.take(indices) == pairs, self._joins.take(indices), NO_TOKEN
        )

    def _join_at(
        self, parts: np.ndarray, merges: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pair at the given position in each row. ``merges`` holds the merged id of each adjacent pair."""
        rows = np.arange(len(parts))
        width = parts.shape[1] - 1
        parts[rows, positions] = merges[rows, positions]
        in_prefix = np.arange(width) <= positions[:, None]
        parts, merges = (
            np.where(in_prefix, matrix[:, :-1], matrix[:, 1:])
            for matrix in (parts, merges)
        )
        # At either end of a row these indices wrap around into the last column, which the caller resets.
        merges[rows, positions - 1] = self._join(
            parts[rows, positions - 1], parts[rows, positions]
        )
        merges[rows, positions] = self._join(
            parts[rows, positions], parts[rows, positions + 1 - width]
        )
        return parts, merges

    def _merge_long(self, piece: bytes) -> list[int]:
        """Encode a long piece in O(n log n) time using a min-heap of candidate merges."""
        size, get_rank = len(piece), self._ranks.get
        part_ends = list(
            range(1, size + 1)
        )  # indexed by part start; 0 once merged into its left neighbour
        prev_starts = list(range(-1, size))
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(piece[i : i + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = part_ends[start]
            if not 0 < middle < end or part_ends[middle] != end:
                continue
            part_ends[start], part_ends[middle], prev_starts[end] = end, 0, start
            if (
                start
                and (rank := get_rank(piece[prev_starts[start] : end])) is not None
            ):
                heapq.heappush(heap, (rank, prev_starts[start], end))
            if (
                end < size
                and (rank := get_rank(piece[start : part_ends[end]])) is not None
            ):
                heapq.heappush(heap, (rank, start, part_ends[end]))
        return [
            self._ranks[piece[start:end]] for start, end in enumerate(part_ends) if end
        ]
