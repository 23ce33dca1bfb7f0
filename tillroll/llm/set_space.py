"""Task-local set similarity in the Jaccard metric space: distances, pivot selection and Voronoi partitioning."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillroll.llm.support.arrays import (
    to_binary_array,
    dense_ranks,
    flatten,
    segment_ids,
)

NUM_PIVOTS = 16

# A split must reduce the pair count to at most this fraction. Sets that pivots cannot separate are compared directly.
SHRINK_FACTOR = 0.8

# Up to this many pairs, brute-force comparison is cheaper than splitting.
_LEAF_PAIRS = 64

# Maximum number of cells in a set-by-element incidence matrix.
_MATRIX_CELLS = 1 << 21

# Tolerance added to candidate windows so that floating-point rounding never drops a pair.
_EPSILON = 1e-9


def intersection_union_sizes(
    left_sets: pa.Array, right_sets: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes for every left/right pair of sets of packed 64-bit elements."""
    (left_items, left_offsets), (right_items, right_offsets) = flatten(
        left_sets, np.uint64
    ), flatten(right_sets, np.uint64)
    elements, ranks = dense_ranks(np.concatenate([left_items, right_items]))
    sides = (ranks[: len(left_items)], left_offsets), (
        ranks[len(left_items) :],
        right_offsets,
    )
    left_count, right_count = (
        np.bincount(side, minlength=len(elements)) for side, _ in sides
    )

    # An element in exactly one set per side contributes to a single pair. Count the rest with a matrix product.
    single_pair = left_count * right_count == 1
    multi_pair = left_count * right_count > 1
    set_lookups = np.zeros((2, len(elements)), np.int64)
    entries = []
    for set_lookup, (side, offsets) in zip(set_lookups, sides):
        set_lookup[side] = set_ids = segment_ids(offsets)
        entries.append(
            (
                set_ids[multi_pair[side]],
                (np.cumsum(multi_pair) - 1)[side[multi_pair[side]]],
                len(offsets) - 1,
            )
        )
    intersection = np.zeros((len(left_sets), len(right_sets)), np.int64)
    np.add.at(
        intersection.ravel(),
        set_lookups[0, single_pair] * len(right_sets) + set_lookups[1, single_pair],
        1,
    )
    num_columns = multi_pair.sum()
    step = _MATRIX_CELLS // max(intersection.shape)
    for start in range(0, num_columns, step):
        width = min(step, num_columns - start)
        left, right = (
            _incidence_matrix(rows, columns - start, (height, width))
            for rows, columns, height in entries
        )
        intersection += (left @ right.T).astype(np.int64)
    return (
        intersection,
        np.diff(left_offsets)[:, None] + np.diff(right_offsets) - intersection,
    )


def jaccard_distances(left_sets: pa.Array, right_sets: pa.Array) -> np.ndarray:
    intersection, union = intersection_union_sizes(left_sets, right_sets)
    return 1 - intersection / union


def majority_set(sample: pa.Array) -> pa.Array:
    """Return a single set of the elements that occur in more than half of the sampled sets."""
    elements, counts = np.unique(flatten(sample, np.uint64)[0], return_counts=True)
    majority = elements[2 * counts > len(sample)]
    return to_binary_array(majority, np.array([0, len(majority)]))


@dataclass(frozen=True)
class JaccardThreshold:
    """Similarity threshold: two sets match when their intersection is at least ``percent`` of their union."""

    percent: int

    @property
    def radius(self) -> float:
        return 1 - self.percent / 100

    @property
    def reach(self) -> float:
        """Maximum radius of a pivot's cell. Most sets are far from every pivot and share one outer cell."""
        return 2 * self.radius

    def links(self, left_sets: pa.Array, right_sets: pa.Array) -> np.ndarray:
        intersection, union = intersection_union_sizes(left_sets, right_sets)
        return 100 * intersection >= self.percent * union

    def near_consensus(self, sets: pa.Array, sample: pa.Array) -> np.ndarray:
        """Return a mask of the sets within half the radius of the sample's ``majority_set``. Any two of them match."""
        intersection, union = intersection_union_sizes(sets, majority_set(sample))
        return (200 * (union - intersection) <= (100 - self.percent) * union)[:, 0]

    def pivots(self, sample: pa.Array) -> pa.Array:
        """Select pivots greedily from the sample, skipping sets that fall in an earlier pivot's cell."""
        separated = jaccard_distances(sample, sample) > self.reach
        selected = []
        for candidate in range(len(sample)):
            if separated[candidate, selected].all():
                selected.append(candidate)
        return sample.take(selected)

    def cells(self, sets: pa.Array, pivots: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return two set-by-cell masks: each set's assigned cell, and the cells in which it may have a match.

        A set assigned to a pivot is no closer to any other pivot. By the triangle inequality, any set within
        the radius of it is at most twice the radius further from that pivot than from its own nearest pivot.
        """
        distances = jaccard_distances(sets, pivots)
        min_distance = distances.min(axis=1)
        cell_ids = np.where(
            min_distance <= self.reach, distances.argmin(axis=1), len(pivots)
        )
        limit = (
            np.minimum(min_distance + 2 * self.radius, self.reach + self.radius)
            + _EPSILON
        )
        candidate_mask = np.column_stack(
            [
                distances <= limit[:, None],
                min_distance > self.reach - self.radius - _EPSILON,
            ]
        )
        return cell_ids[:, None] == np.arange(len(pivots) + 1), candidate_mask

    def leaves(
        self, sets: pa.Array, members: np.ndarray, candidates: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Recursively partition ``members`` into disjoint cells and yield each with the ``candidates`` it may match."""
        num_pairs = len(members) * len(candidates)
        if num_pairs > _LEAF_PAIRS:
            pivots = self.pivots(sets.take(members[:: -(-len(members) // NUM_PIVOTS)]))
            member_mask = self.cells(sets.take(members), pivots)[0]
            candidate_mask = self.cells(sets.take(candidates), pivots)[1]
            if (
                member_mask.sum(axis=0) @ candidate_mask.sum(axis=0)
                <= SHRINK_FACTOR * num_pairs
            ):
                for is_member, is_candidate in zip(member_mask.T, candidate_mask.T):
                    yield from self.leaves(
                        sets, members[is_member], candidates[is_candidate]
                    )
                return
        if num_pairs:
            yield members, candidates


def _incidence_matrix(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    matrix = np.zeros(shape, np.float32)
    in_bounds = (columns >= 0) & (columns < shape[1])
    matrix[rows[in_bounds], columns[in_bounds]] = 1
    return matrix
