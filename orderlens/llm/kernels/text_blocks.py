"""Blocks of whole texts concatenated into one byte array, for vectorized processing across documents."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from orderlens.llm.kernels.arrays import binary_contents, batch_slices

BLOCK_BYTES = 1 << 20
CODE_POINTS = 0x110000
REPLACEMENT_CHARACTER = 0xFFFD


class TextBlock(NamedTuple):
    """Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``; ``rows`` is the block's slice of the source batch."""

    data: np.ndarray
    offsets: np.ndarray
    rows: slice


class Characters(NamedTuple):
    """A decoded block: its code points, the byte offset of each, and the text offsets in code points."""

    points: np.ndarray
    byte_starts: np.ndarray
    offsets: np.ndarray


def iter_text_blocks(
    texts: pa.Array, max_bytes: int = BLOCK_BYTES
) -> Iterator[TextBlock]:
    """Yield size-limited blocks from a batch of non-null texts. An oversized text gets its own block, unsplit."""
    data, offsets = binary_contents(texts)
    for rows in batch_slices(offsets, max_bytes):
        block_offsets = offsets[rows.start : rows.stop + 1]
        yield TextBlock(
            data[block_offsets[0] : block_offsets[-1]],
            block_offsets - block_offsets[0],
            rows,
        )


def single_text_block(data: np.ndarray) -> TextBlock:
    return TextBlock(data, np.array([0, len(data)]), slice(0, 1))


def decode_utf8(block: TextBlock) -> Characters:
    """Decode UTF-8. Malformed bytes yield an unspecified code point; every byte belongs to exactly one character."""
    data = block.data
    is_lead = (data & 0xC0) != 0x80
    is_lead[block.offsets[block.offsets < len(data)]] = True
    byte_starts = np.flatnonzero(is_lead)
    points = data.take(byte_starts).astype(np.int32)

    non_ascii = np.flatnonzero(points >= 0x80)
    lead = points[non_ascii]
    lead_offsets = byte_starts[non_ascii]
    bits = lead
    for byte_index in (1, 2, 3):
        bits = bits << 6 | data.take(lead_offsets + byte_index, mode="clip") & 0x3F
    by_length = [
        np.minimum(bits & 0x1FFFFF, CODE_POINTS - 1),
        bits >> 6 & 0xFFFF,
        bits >> 12 & 0x7FF,
    ]
    points[non_ascii] = np.select(
        [lead >= 0xF0, lead >= 0xE0, lead >= 0xC0], by_length, REPLACEMENT_CHARACTER
    )
    return Characters(points, byte_starts, np.searchsorted(byte_starts, block.offsets))
