"""Top-k search over one shard of integer vectors using the threshold algorithm (Fagin, Lotem and Naor, PODS 2001).

Each dimension has a list of rows sorted by that component. A search scans all lists in lockstep, in the direction
given by the sign of the anchor's component, and scores each new row by random access. No unseen row can score above
the threshold, which is the dot product of the anchor and the last values read from the lists.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_INITIAL_DEPTH = 16
# float32 represents every integer below this limit, so its much faster dot products are exact.
_MAX_EXACT_FLOAT32_INT = 2**24


class ScoreWindow(NamedTuple):
    """An inclusive score range from ``lowest`` to ``highest``."""

    lowest: int
    highest: int


class SearchResult(NamedTuple):
    """The top (score, row) pairs for each window, best first, and the number of rows scored to find them."""

    best: list[list[tuple[int, int]]]
    scored: int


class SortedLists:
    """Per-dimension sorted lists for a shard, which must have at least one row and one dimension."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        self._singles = vectors.astype(np.float32)
        self._magnitudes = np.abs(vectors).max(axis=0).astype(float)
        ascending = np.argsort(vectors.T, axis=1)
        self._lists = np.stack([ascending, ascending[:, ::-1]])

    def search(
        self,
        anchor: np.ndarray,
        windows: Sequence[ScoreWindow],
        k: int,
        is_eligible: np.ndarray,
    ) -> SearchResult:
        """Return the ``k`` highest-scoring eligible rows in each window, breaking ties by lowest row index.

        A window is complete once the threshold is below its lower bound or strictly below its kth score (an unseen
        row with an equal score could still win the tie). The scan depth doubles between threshold checks.
        """
        dimensions = np.flatnonzero(anchor) if anchor.any() else np.zeros(1, np.int64)
        directions = (anchor[dimensions] > 0).astype(np.int64)
        weights = anchor[dimensions].tolist()
        vectors = (
            self._singles
            if self._magnitudes @ np.abs(anchor) < _MAX_EXACT_FLOAT32_INT
            else self._vectors
        )
        anchor = anchor.astype(vectors.dtype)
        top_k = [[] for _ in windows]
        cutoffs = {
            i: window.lowest
            for i, window in enumerate(windows)
            if window.lowest <= window.highest
        }
        is_unseen = is_eligible.copy()
        depth = 0
        num_scored = 0
        while cutoffs and is_unseen.any():
            scanned_rows = self._lists[
                directions, dimensions, depth : max(2 * depth, _INITIAL_DEPTH)
            ]
            was_unseen = is_unseen.copy()
            is_unseen[scanned_rows] = False
            rows = np.flatnonzero(was_unseen != is_unseen)
            scores = (vectors.take(rows, axis=0) @ anchor).astype(np.int64)
            depth = depth + scanned_rows.shape[1]
            num_scored = num_scored + len(rows)
            for i, cutoff in cutoffs.items():
                candidates = np.flatnonzero(
                    (scores >= cutoff) & (scores <= windows[i].highest)
                )
                if len(candidates):
                    top_k[i] = _merge_top_k(
                        top_k[i], scores[candidates], rows[candidates], k
                    )
                    cutoffs[i] = top_k[i][-1][0] if len(top_k[i]) == k else cutoff
            last_values = self._vectors[scanned_rows[:, -1], dimensions].tolist()
            threshold = sum(
                weight * value for weight, value in zip(weights, last_values)
            )
            cutoffs = {i: score for i, score in cutoffs.items() if threshold >= score}
        return SearchResult(top_k, num_scored)


def _merge_top_k(
    top_k: list[tuple[int, int]], scores: np.ndarray, rows: np.ndarray, k: int
) -> list[tuple[int, int]]:
    top_indices = np.lexsort((rows, -scores))[:k]
    candidates = zip(scores[top_indices].tolist(), rows[top_indices].tolist())
    return sorted([*top_k, *candidates], key=lambda entry: (-entry[0], entry[1]))[:k]
