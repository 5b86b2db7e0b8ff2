"""A cover tree over integer points, with a search that assigns entire subtrees to their nearest centroids.

Based on Beygelzimer, Kakade and Langford (2006), with the separation invariant enforced only among siblings. Each node
is an input point that covers its subtree within a power-of-two radius. Its children, starting with the self-child,
cover their subtrees within half that radius and are separated by more than half that radius. Construction and search
are vectorized across all nodes of a level.
"""

from typing import NamedTuple

import numpy as np

from orderlens.llm.kernels.arrays import expand_ranges, lengths_to_offsets, run_offsets

# Points become direct children of a node if it has at most LEAF_SIZE points, or if its first MAX_COVERING_CHILDREN
# children do not cover them. This keeps construction linear in high dimensions, where nearly all points are far apart.
LEAF_SIZE = 12
MAX_COVERING_CHILDREN = 48

# Pruning bounds use square roots, so widen them by a margin well above float64 rounding error.
BOUND_MARGIN = 1 + 1e-9


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


class Level(NamedTuple):
    """One tree level. Node ``i`` is point ``firsts[i]``; its radius covers the ``sizes[i]`` points starting there."""

    firsts: np.ndarray
    sizes: np.ndarray
    squared_radii: np.ndarray


class Assignment(NamedTuple):
    """Subtrees that partition the points, each subtree's ``nearest`` centroid, and the number of distances computed."""

    firsts: np.ndarray
    sizes: np.ndarray
    nearest: np.ndarray
    distances_computed: int


def _assign_to_children(
    points: np.ndarray, parents: Level
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's covering child and its squared distance to it. ``points`` must be grouped by parent."""
    parent_idx = np.repeat(np.arange(len(parents.sizes)), parents.sizes)
    squared_cover_radii = 4.0 ** (np.ceil(np.log2(parents.squared_radii) / 2) - 1)
    child_idx = np.arange(len(points))
    child_sq_dists = np.zeros(len(points), np.int64)
    unassigned = np.flatnonzero(parents.sizes[parent_idx] > LEAF_SIZE)
    for _ in range(MAX_COVERING_CHILDREN):
        if not len(unassigned):
            break
        unassigned_parent_idx = parent_idx.take(unassigned)
        offsets = run_offsets(unassigned_parent_idx)
        candidates = np.repeat(unassigned.take(offsets[:-1]), np.diff(offsets))
        sq_dists = squared_norms(
            points.take(unassigned, axis=0) - points.take(candidates, axis=0)
        )
        is_covered = sq_dists <= squared_cover_radii.take(unassigned_parent_idx)
        covered = unassigned[is_covered]
        unassigned = unassigned[~is_covered]
        child_idx[covered], child_sq_dists[covered] = (
            candidates[is_covered],
            sq_dists[is_covered],
        )
    return child_idx, child_sq_dists


class CoverTree:
    """A cover tree over one or more points. Subtrees are stored contiguously, so their sums come from prefix sums."""

    def __init__(self, points: np.ndarray):
        self.order = np.arange(len(points))
        root_squared_radius = squared_norms(points - points[0]).max(keepdims=True)
        self.levels = [
            Level(np.zeros(1, np.int64), np.array([len(points)]), root_squared_radius)
        ]
        while (is_parent := self.levels[-1].squared_radii > 0).any():
            parents = Level(*(column[is_parent] for column in self.levels[-1]))
            positions = expand_ranges(parents.firsts, parents.sizes)
            point_idx = self.order.take(positions)
            child_idx, sq_dists = _assign_to_children(
                points.take(point_idx, axis=0), parents
            )
            sort_order = np.argsort(child_idx, kind="stable")
            self.order[positions] = point_idx.take(sort_order)
            offsets = run_offsets(child_idx.take(sort_order))
            squared_radii = np.maximum.reduceat(sq_dists.take(sort_order), offsets[:-1])
            self.levels.append(
                Level(positions.take(offsets[:-1]), np.diff(offsets), squared_radii)
            )
        self.points = points.take(self.order, axis=0)
        self._cumulative_sums = np.cumulative_sum(
            self.points, axis=0, include_initial=True
        )

    def assign(self, centroids: np.ndarray) -> Assignment:
        """Assign each point to its nearest centroid without visiting every point. Ties go to the lower index.

        By the triangle inequality, a centroid can be pruned for an entire subtree if its distance to the node exceeds
        the nearest centroid's distance plus twice the node's radius. A node is resolved when one candidate remains or
        all its points are identical. The search descends only into unresolved nodes, with their remaining candidates.
        """
        nodes, candidates, n_candidates = (
            np.zeros(1, np.int64),
            np.arange(len(centroids)),
            np.array([len(centroids)]),
        )
        resolved, n_distances = [], 0
        for depth, level in enumerate(self.levels):
            starts, sizes, squared_radii = (column.take(nodes) for column in level)
            offsets = lengths_to_offsets(n_candidates)[:-1]
            sq_dists = squared_norms(
                self.points.take(starts.repeat(n_candidates), axis=0)
                - centroids.take(candidates, axis=0)
            )
            min_sq_dists = np.minimum.reduceat(sq_dists, offsets)
            slack = (
                4
                * (np.sqrt(min_sq_dists * 1.0 * squared_radii) + squared_radii)
                * BOUND_MARGIN
            )
            within_bound = sq_dists - min_sq_dists.repeat(n_candidates) <= slack.repeat(
                n_candidates
            )
            candidates = candidates[within_bound]
            n_candidates = np.add.reduceat(within_bound, offsets, dtype=np.int64)
            offsets = lengths_to_offsets(n_candidates)[:-1]
            n_distances = n_distances + len(sq_dists)

            unresolved = (n_candidates > 1) & (squared_radii > 0)
            resolved.append(
                (
                    starts[~unresolved],
                    sizes[~unresolved],
                    candidates.take(offsets[~unresolved]),
                )
            )
            if not unresolved.any():
                break
            child_bounds = np.searchsorted(
                self.levels[depth + 1].firsts,
                [starts[unresolved], (starts + sizes)[unresolved]],
            )
            n_children = child_bounds[1] - child_bounds[0]
            nodes, n_candidates = expand_ranges(
                child_bounds[0], n_children
            ), n_candidates[unresolved].repeat(n_children)
            candidates = candidates.take(
                expand_ranges(offsets[unresolved].repeat(n_children), n_candidates)
            )
        return Assignment(*np.hstack(resolved), n_distances)

    def nearest(self, centroids: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest centroid, in the original input order."""
        starts, sizes, nearest, _ = self.assign(centroids)
        labels = np.empty(len(self.order), np.int64)
        labels[self.order.take(expand_ranges(starts, sizes))] = nearest.repeat(sizes)
        return labels

    def totals(self, centroids: np.ndarray) -> np.ndarray:
        """Return one row per centroid: the componentwise sum of its assigned points, followed by their count."""
        starts, sizes, nearest, _ = self.assign(centroids)
        sums = self._cumulative_sums.take(
            starts + sizes, axis=0
        ) - self._cumulative_sums.take(starts, axis=0)
        totals = np.zeros((centroids.shape[1] + 1, len(centroids)), np.int64)
        for total, values in zip(totals, [*sums.T, sizes], strict=True):
            np.add.at(total, nearest, values)
        return totals.T
