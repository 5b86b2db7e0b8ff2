"""Winnowing anchors (minimizers) for co-locating identical text windows without emitting every window.

A window's anchor is the minimum hash of its shorter, fixed-length substrings (Schleimer, Wilkerson and Aiken, 2003).
It depends only on the window's bytes, and adjacent windows usually share the same anchor.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from orderlens.llm.kernels.arrays import splitmix64
from orderlens.llm.kernels.text_blocks import iter_text_blocks

BLOCK_BYTES = 48 << 10


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an ``anchor``, with start positions in ``[first, end)`` within a passage."""

    passage: np.ndarray
    first: np.ndarray
    end: np.ndarray
    anchor: np.ndarray


def _doubling_steps(width: int) -> list[int]:
    """Return the increments that grow a range from length 1 to ``width``, at most doubling it at each step."""
    return [
        min(1 << level, width - (1 << level))
        for level in range((width - 1).bit_length())
    ]


def _window_anchors(
    data: np.ndarray, window_bytes: int, anchor_bytes: int, multipliers: np.ndarray
) -> np.ndarray:
    hashes = data.astype(np.uint64)
    for step, multiplier in zip(
        _doubling_steps(anchor_bytes), multipliers, strict=False
    ):
        mixed = hashes[:-step] * multiplier
        mixed ^= mixed >> 29
        mixed += hashes[step:]
        hashes = mixed
    for step in _doubling_steps(window_bytes - anchor_bytes + 1):
        hashes = np.minimum(hashes[:-step], hashes[step:])
    return hashes


def anchor_runs(
    passages: pa.Array, window_bytes: int, anchor_bytes: int, seed: int
) -> AnchorRuns:
    """Return the anchor runs of all windows, in order. Requires one or more passages, each at least one window long."""
    multipliers = splitmix64(np.arange(64) + 64 * seed) | 1
    parts = []
    for block in iter_text_blocks(passages, BLOCK_BYTES):
        anchors = _window_anchors(block.data, window_bytes, anchor_bytes, multipliers)
        is_boundary = np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
        is_boundary[block.offsets[:-1]] = True
        bounds = np.flatnonzero(is_boundary)
        passage_idx = np.repeat(
            np.arange(len(block.offsets) - 1),
            np.diff(np.searchsorted(bounds[:-1], block.offsets)),
        )
        ends = np.minimum(bounds[1:], block.offsets[passage_idx + 1] - window_bytes + 1)
        valid_runs = np.flatnonzero(bounds[:-1] < ends)
        passage_idx = passage_idx[valid_runs]
        starts = bounds[valid_runs]
        passage_starts = block.offsets[passage_idx]
        spans = (
            passage_idx + block.rows.start,
            starts - passage_starts,
            ends[valid_runs] - passage_starts,
        )
        parts.append(
            (
                *(column.astype(np.int32) for column in spans),
                splitmix64(anchors[starts] + multipliers[-1]),
            )
        )
    return AnchorRuns(*map(np.concatenate, zip(*parts, strict=True)))
