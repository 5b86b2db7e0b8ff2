"""Matching statistics from a run-length encoded Burrows-Wheeler transform (BWT).

The index is an r-index (Gagie, Navarro and Prezza, 2018): one entry per BWT run, with the suffix array sampled only at
run boundaries. Patterns are streamed through it from right to left as in PHONI (Boucher et al., 2021), which reads
the text only to choose between two run boundaries after a mismatch.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from orderlens.llm.kernels.arrays import lengths_to_offsets, run_offsets
from orderlens.llm.kernels.suffix_arrays import BitVector, suffix_array

# Symbol 0 terminates the indexed text and 1 terminates each passage. Bytes that occur in the text are numbered from 2.
END_OF_PASSAGE, FIRST_BYTE = 1, 2

# Patterns are split into about this many vector lanes, which are processed in lockstep.
LANES = 4096


class RunLengthIndex:
    """An index of passages that reports matches of up to ``max_length`` bytes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, max_length: int):
        is_used = np.bincount(data, minlength=256) > 0
        self._foreign = FIRST_BYTE + int(is_used.sum())
        symbol_ids = np.where(
            is_used, FIRST_BYTE + np.cumsum(is_used) - 1, self._foreign
        )
        self._symbol_of_byte = symbol_ids.astype(np.min_scalar_type(self._foreign))
        self._max_length = max_length
        text = np.pad(
            np.insert(self._symbol_of_byte.take(data), offsets[1:], END_OF_PASSAGE),
            (0, 1),
        )
        self._text_from = sliding_window_view(
            np.pad(text, (0, max_length - 1)), max_length
        )

        suffixes = suffix_array(text)
        bwt = text.take(suffixes - 1)
        self._run_offsets = run_offsets(bwt)
        starts = self._run_offsets[:-1]
        ends = self._run_offsets[1:]
        self._symbols = bwt.take(starts)
        self._first_samples, self._last_samples = (
            suffixes.take(rows).astype(np.int32) for rows in (starts, ends - 1)
        )
        self._run_ends = BitVector(np.append(bwt[1:] != bwt[:-1], True))

        # Sorted by symbol, the runs make up the first column, which gives each run its LF-mapping offset.
        self._by_symbol = np.argsort(self._symbols, kind="stable")
        self._sorted_keys = (
            self._symbols.take(self._by_symbol).astype(np.int64) * len(starts)
            + self._by_symbol
        )
        self._shifts = np.empty(len(starts), np.int32)
        first_rows = lengths_to_offsets((ends - starts).take(self._by_symbol))[:-1]
        self._shifts[self._by_symbol] = first_rows - starts.take(self._by_symbol)

    def matching_statistics(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the length of the longest match starting at each pattern byte, capped at ``max_length``."""
        stream = np.insert(self._symbol_of_byte.take(data), offsets[1:], self._foreign)
        lane_length = max(-(-len(stream) // LANES), 2 * self._max_length)
        # Lanes overlap so that the full match length is known by the time the scan reaches a lane's own last byte.
        overlap = self._max_length - 1
        padded = np.pad(
            stream,
            (0, -len(stream) % lane_length + overlap),
            constant_values=self._foreign,
        )
        step_symbols = np.ascontiguousarray(
            sliding_window_view(padded, lane_length + overlap)[::lane_length].T
        )

        statistics = np.empty(step_symbols.shape, np.int32)
        rows = np.zeros(step_symbols.shape[1], np.int64)
        lengths = np.zeros(step_symbols.shape[1], np.int32)
        positions = np.full(step_symbols.shape[1], self._first_samples[0])
        for step in reversed(range(len(step_symbols))):
            runs = self._run_ends.rank(rows)
            mismatched = np.flatnonzero(self._symbols.take(runs) != step_symbols[step])
            if len(mismatched):
                runs[mismatched], rows[mismatched], positions[mismatched], lcp = (
                    self._jump(
                        runs[mismatched],
                        positions[mismatched],
                        step_symbols[step, mismatched],
                    )
                )
                lengths[mismatched] = np.minimum(lengths[mismatched], lcp)
            rows += self._shifts.take(runs)
            positions -= 1
            lengths += 1
            statistics[step] = lengths
        flat_statistics = np.minimum(
            statistics[:lane_length].T.ravel()[: len(stream)], self._max_length
        )
        return np.delete(flat_statistics, offsets[1:] + np.arange(len(offsets) - 1))

    def _jump(
        self, runs: np.ndarray, positions: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Jump to the nearest run of each symbol above or below the current row.

        Choose the run whose boundary has the longest common prefix (LCP) with the current row. Return that run, its
        row, its text position, and the LCP length, which is -1 if the symbol does not occur in the text.
        """
        indices = np.searchsorted(
            self._sorted_keys, symbols.astype(np.int64) * len(self._symbols) + runs
        )
        above = self._by_symbol.take(indices - 1)
        below = self._by_symbol.take(indices, mode="wrap")
        candidates = np.stack([above, below])
        samples = np.stack(
            [self._last_samples.take(above), self._first_samples.take(below)]
        )
        is_mismatch = self._text_from[samples] != self._text_from[positions]
        is_mismatch[:, :, -1] = True
        lcp = np.where(
            self._symbols.take(candidates) == symbols, is_mismatch.argmax(axis=2), -1
        )
        use_above = lcp[0] >= lcp[1]
        rows = np.where(
            use_above,
            self._run_offsets.take(above + 1) - 1,
            self._run_offsets.take(below),
        )
        return (
            np.where(use_above, *candidates),
            rows,
            np.where(use_above, *samples),
            lcp.max(axis=0),
        )
