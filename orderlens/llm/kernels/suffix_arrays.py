"""Suffix array construction and bit vector rank queries, shared by both Burrows-Wheeler indexes."""

import numpy as np

KEY_BITS = 63


def _sort_by_key(
    keys: np.ndarray, items: np.ndarray, item_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by key. Packing key and item into one integer, when they fit, is several times faster."""
    if int(keys.max()).bit_length() + item_bits > KEY_BITS:
        order = np.argsort(keys)
        return keys[order], items[order]
    packed = keys << item_bits | items
    packed.sort()
    return packed >> item_bits, packed & ((1 << item_bits) - 1)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text that ends in a unique zero sentinel.

    Uses prefix doubling: each round doubles the prefix length and sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    position_bits = size.bit_length()
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = max((KEY_BITS - position_bits) // symbol_bits, 1)
    keys = np.zeros(size, np.int64)
    for shift in range(min(prefix_length, size)):
        keys <<= symbol_bits
        keys[: size - shift] |= symbols[shift:]

    order = np.empty(size, np.int64)
    rank = np.empty(size, np.int32)
    slots = suffixes = np.arange(size)
    while True:
        keys, suffixes = _sort_by_key(keys, suffixes, position_bits)
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        order[slots] = suffixes
        rank[suffixes] = np.maximum.accumulate(slots * is_group_start[:-1])
        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        if not len(tied):
            return order
        slots = slots.take(tied)
        suffixes = suffixes.take(tied)
        keys = rank.take(suffixes).astype(np.int64) << position_bits | rank.take(
            suffixes + prefix_length
        )
        prefix_length *= 2


class BitVector:
    """A packed bit vector that stores the cumulative popcount before each 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8 + 8)).view("<u8")
        counts = np.bitwise_count(self._words)
        self._ones_before = np.cumsum(counts, dtype=np.int64) - counts

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words.take(positions >> 6) >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_indices = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before.take(word_indices) + np.bitwise_count(
            self._words.take(word_indices) & low_mask
        )
