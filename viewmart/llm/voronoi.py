"""Voronoi partitioning of sets by Jaccard distance, and an exact similarity join for regions that fit in one task.

If two sets are within ``radius`` of each other, their distances to any pivot differ by at most ``radius``. So when
their nearest pivots differ, each is at most ``2 * radius`` farther from the other's pivot than from its own.
Replicating the sets in that window to the lower-numbered region ensures that every such pair shares a region
(Jacox and Samet, "Metric Space Similarity Joins", TODS 2008).

Sets are non-empty arrays of distinct shingle hashes.
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np

PIVOT_CANDIDATES = 16

# Unrelated texts are at distance 1 from every pivot, so they would fall in every window. A virtual pivot at this
# distance from every set gives them their own region. The triangle inequality holds for values of 0.5 or more.
_OUTER_DISTANCE = 0.5
_PIVOT_SEPARATION = 0.5
_LEAF_SIZE = 24
_MAX_SPLIT_COST_RATIO = 0.75
_COLUMNS_PER_PRODUCT = 2048
_ROUNDING_TOLERANCE = 1e-9

Sets = Sequence[np.ndarray]


def choose_pivots(candidates: Sets) -> list[int]:
    """Greedily select well-separated candidates, starting with the first. Nearby pivots would not partition the sets."""
    sizes = _get_set_sizes(candidates)
    distances = _compute_jaccard_distances(
        _compute_intersection_sizes(candidates), sizes, sizes
    )
    pivot_indices = []
    for candidate in range(len(candidates)):
        if (distances[candidate, pivot_indices] > _PIVOT_SEPARATION).all():
            pivot_indices.append(candidate)
    return pivot_indices


def split(
    sets: Sets, pivots: Sets, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return two Boolean set-by-region matrices: region membership, and whether a set is similar to the region's pivot.

    There is one region per pivot, plus a final region for sets that are far from every pivot.
    """
    sizes = _get_set_sizes(sets)
    pivot_sizes = _get_set_sizes(pivots)
    shingles = np.concatenate(sets)
    offsets = np.cumsum(sizes) - sizes
    pivot_masks = (
        pivot.take(np.searchsorted(pivot, shingles), mode="clip") == shingles
        for pivot in pivots
    )
    overlaps = np.column_stack(
        [np.add.reduceat(mask, offsets, dtype=np.int64) for mask in pivot_masks]
    )
    distances = np.pad(
        _compute_jaccard_distances(overlaps, sizes, pivot_sizes),
        ((0, 0), (0, 1)),
        constant_values=_OUTER_DISTANCE,
    )
    in_window = (
        distances
        <= distances.min(axis=1, keepdims=True)
        + 2 * float(1 - threshold)
        + _ROUNDING_TOLERANCE
    )
    membership = in_window & (
        np.arange(len(pivots) + 1) <= distances.argmin(axis=1, keepdims=True)
    )
    return membership, np.pad(
        _are_similar(overlaps, sizes, pivot_sizes, threshold), ((0, 0), (0, 1))
    )


def join_region(sets: Sets, threshold: Fraction) -> np.ndarray:
    """Return a symmetric Boolean matrix marking the pairs of sets with Jaccard similarity of at least ``threshold``.

    The region is split recursively while that reduces the number of pairs. Remaining pairs are compared directly.
    """
    if len(sets) > _LEAF_SIZE:
        candidates = sets[:: -(-len(sets) // PIVOT_CANDIDATES)]
        membership, _ = split(
            sets, [candidates[pivot] for pivot in choose_pivots(candidates)], threshold
        )
        if (membership.sum(axis=0) ** 2).sum() <= _MAX_SPLIT_COST_RATIO * len(
            sets
        ) ** 2:
            adjacency = np.zeros((len(sets), len(sets)), bool)
            for members in filter(len, map(np.flatnonzero, membership.T)):
                adjacency[np.ix_(members, members)] |= join_region(
                    [sets[member] for member in members], threshold
                )
            return adjacency
    return _are_similar(
        _compute_intersection_sizes(sets),
        _get_set_sizes(sets),
        _get_set_sizes(sets),
        threshold,
    )


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each set with the lowest index in its connected component of the similarity graph."""
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, len(labels)).min(axis=1), labels
    ):
        labels = min_labels[min_labels]
    return labels


def _get_set_sizes(sets: Sets) -> np.ndarray:
    return np.fromiter(map(len, sets), np.int64)


def _compute_jaccard_distances(
    overlaps: np.ndarray, row_sizes: np.ndarray, column_sizes: np.ndarray
) -> np.ndarray:
    return 1 - overlaps / (row_sizes[:, None] + column_sizes - overlaps)


def _are_similar(
    overlaps: np.ndarray,
    row_sizes: np.ndarray,
    column_sizes: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    return threshold.denominator * overlaps >= threshold.numerator * (
        row_sizes[:, None] + column_sizes - overlaps
    )


def _compute_intersection_sizes(sets: Sets) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices over bounded chunks of shared shingles."""
    sizes = _get_set_sizes(sets)
    distinct = np.unique_all(np.concatenate(sets))
    is_shared = distinct.counts[distinct.inverse_indices] > 1
    # When sorted by first occurrence, adjacent shingles tend to belong to the same few sets.
    first_seen = distinct.indices[distinct.inverse_indices[is_shared]]
    order = np.argsort(first_seen)
    set_indices = np.repeat(np.arange(len(sets)), sizes)[is_shared][order]
    columns = np.cumsum(np.diff(first_seen[order], prepend=-1) > 0) - 1
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, columns.max(initial=-1) + 1, _COLUMNS_PER_PRODUCT):
        chunk = slice(*np.searchsorted(columns, [start, start + _COLUMNS_PER_PRODUCT]))
        chunk_sets, rows = np.unique(set_indices[chunk], return_inverse=True)
        incidence = np.zeros((len(chunk_sets), _COLUMNS_PER_PRODUCT), np.float32)
        incidence[rows, columns[chunk] - start] = 1
        overlaps[np.ix_(chunk_sets, chunk_sets)] += (incidence @ incidence.T).astype(
            np.int64
        )
    np.fill_diagonal(overlaps, sizes)
    return overlaps
