"""An FM-index (Ferragina and Manzini, 2000) with vectorized search over a batch of phrases."""

import numpy as np

from orderlens.llm.kernels.arrays import expand_ranges
from orderlens.llm.kernels.suffix_arrays import BitVector, suffix_array

SAMPLE_INTERVAL = 16
NO_SYMBOL = -1


class WaveletTree:
    """A wavelet tree in matrix layout, with one bit vector per level.

    The levels split by the lowest bit first, so the leaves lie in symbol order. Following a position down the tree
    thus gives the number of smaller symbols plus the symbol's rank there: the last-to-first map of an FM-index.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols & (1 << level)) != 0
            zeros = symbols.compress(~bits)
            self._levels.append((BitVector(bits), len(zeros)))
            symbols = np.concatenate([zeros, symbols.compress(bits)])

    def last_to_first(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Apply the LF mapping to each position, using the given symbol or, by default, the one stored there."""
        for level, (bits, n_zeros) in enumerate(self._levels):
            goes_right = bits.at(positions) if symbols is None else symbols >> level & 1
            ones = bits.rank(positions)
            positions = np.where(goes_right, n_zeros + ones, positions - ones)
        return positions


class FMIndex:
    """An index of a text that ends in a unique zero sentinel. It stores neither the text nor the full suffix array."""

    def __init__(self, symbols: np.ndarray):
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % SAMPLE_INTERVAL == 0
        self._size = len(symbols)
        self._transform = WaveletTree(symbols.take(suffixes - 1))
        self._sampled_rows = BitVector(is_sampled)
        self._samples = suffixes.compress(is_sampled)

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and text position of every occurrence of every phrase.

        Each phrase is a row of symbols from the text's alphabet; shorter phrases are left-padded with ``NO_SYMBOL``.
        """
        active_ids = np.arange(len(phrases))
        row_ranges = np.repeat([[0], [self._size]], len(phrases), axis=1)
        for column in phrases.T[::-1]:
            symbols = column[active_ids]
            row_ranges = np.where(
                symbols == NO_SYMBOL,
                row_ranges,
                self._transform.last_to_first(row_ranges, symbols),
            )
            has_match = row_ranges[0] < row_ranges[1]
            active_ids = active_ids[has_match]
            row_ranges = row_ranges[:, has_match]
        counts = row_ranges[1] - row_ranges[0]
        return np.repeat(active_ids, counts), self._locate(
            expand_ranges(row_ranges[0], counts)
        )

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by applying the LF mapping until a sampled row is reached."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            found = self._sampled_rows.at(rows)
            positions[pending[found]] = (
                self._samples[self._sampled_rows.rank(rows[found])] + steps
            )
            pending = pending[~found]
            rows = self._transform.last_to_first(rows[~found])
            steps = steps + 1
        return positions
