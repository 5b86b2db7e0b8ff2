"""Segment statistics of integer vectors, and per-region bounding boxes that give upper bounds on inner products.

Each vector has a fixed-length summary: the mean and standard deviation of each pair of leading components, the norm of
the remaining components, and a small fraction of its full norm. The inner product of two summaries is an upper bound
on that of the vectors.
"""

import math

import numpy as np
import pyarrow as pa

from orderlens.llm.kernels.arrays import expand_ranges, lengths_to_offsets, run_offsets

# Bounds are computed in float64. Appending this fraction of the norm to each summary amply covers the rounding error.
ROUNDING_TOLERANCE = 1e-4


def leading_components(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Return the vectors as matrix rows, truncated or zero-padded to ``width``."""
    lengths = vectors.value_lengths().to_numpy()
    clipped_lengths = np.minimum(lengths, width)
    matrix = np.zeros((len(vectors), width), np.int64)
    indices = expand_ranges(lengths_to_offsets(lengths)[:-1], clipped_lengths)
    matrix[np.arange(width) < clipped_lengths[:, None]] = vectors.flatten().to_numpy()[
        indices
    ]
    return matrix


def segment_statistics(
    matrix: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and standard deviation of each row's segments, scaled by ``sqrt(length)``."""
    segments = matrix.reshape(
        len(matrix), matrix.shape[1] // length, length
    ) * math.sqrt(length)
    return segments.mean(axis=2), segments.std(axis=2)


def summarize_vectors(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Summarize each vector as ``width + 2`` values. ``width``, the number of leading components, must be even."""
    lengths = vectors.value_lengths().to_numpy()
    heads = leading_components(vectors, width).astype(np.float64)
    n_tail = np.maximum(lengths - width, 0)
    tails = vectors.flatten().to_numpy()[
        expand_ranges(lengths_to_offsets(lengths)[1:] - n_tail, n_tail)
    ]
    tail_sq_norms = np.bincount(
        np.repeat(np.arange(len(vectors)), n_tail),
        tails.astype(np.float64) ** 2,
        len(vectors),
    )
    norms = np.sqrt((heads**2).sum(axis=1) + tail_sq_norms)
    return np.column_stack(
        [
            *segment_statistics(heads, 2),
            np.sqrt(tail_sq_norms),
            ROUNDING_TOLERANCE * norms,
        ]
    )


def nearest_pivots(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return ((pivots**2).sum(axis=1) - 2 * points @ pivots.T).argmin(axis=1)


class Envelopes:
    """Per-region bounding boxes: the element-wise minimum (``low``) and maximum (``high``) of the vector summaries."""

    def __init__(self, n_regions: int, width: int):
        self.width = width
        self.low = np.full((n_regions, width + 2), math.inf)
        self.high = np.full((n_regions, width + 2), -math.inf)

    def enclose(self, regions: np.ndarray, summaries: np.ndarray) -> None:
        """Expand each region's bounding box to contain the ``summaries`` assigned to it."""
        order = np.argsort(regions)
        run_starts = run_offsets(regions[order])[:-1]
        unique_regions = regions[order[run_starts]]
        summaries = summaries[order]
        self.low[unique_regions] = np.minimum(
            self.low[unique_regions], np.minimum.reduceat(summaries, run_starts)
        )
        self.high[unique_regions] = np.maximum(
            self.high[unique_regions], np.maximum.reduceat(summaries, run_starts)
        )

    def _filled(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        regions = np.flatnonzero(self.low[:, 0] <= self.high[:, 0])
        return regions, self.low[regions], self.high[regions]

    def likeliest(self, queries: np.ndarray) -> np.ndarray:
        """For each query summary, return the region whose box centre has the largest inner product with it."""
        regions, low, high = self._filled()
        return regions[(queries @ (low + high).T).argmax(axis=1)]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return a score upper bound per query summary and region: the tighter of the box and max-norm bounds."""
        regions, low, high = self._filled()
        box_bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
        norm_bounds = np.outer(queries[:, -1], high[:, -1]) * (
            1 + ROUNDING_TOLERANCE**-2
        )
        bounds = np.full((len(queries), len(self.low)), -math.inf)
        bounds[:, regions] = np.minimum(box_bounds, norm_bounds)
        return bounds
