"""In-memory part of the vector index: balanced centroids and a graph for approximate nearest-centroid search."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_DEGREE = 24
_OUTWARD_EDGES = 6
_ENTRY_POINTS = 16
_SPLIT_STEPS = 6
_REFINEMENTS = 8
_OVERSIZE_FACTOR = 1.5
_MAX_CELLS_PER_CHUNK = 1 << 21


@dataclass(frozen=True)
class CentroidGraph:
    """A nearest-neighbour graph of centroids. Each also links to the next by index, so all are reachable.

    Additional edges lead from each centroid to those with the largest projection along its direction from the mean,
    because a tight, isolated cluster would receive no nearest-neighbour edges from outside.
    """

    centroids: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_clusters: int) -> CentroidGraph:
        """Build the graph over the centroids that ``fit_balanced_centroids`` finds for the sample."""
        centroids = fit_balanced_centroids(sample, n_clusters)
        degree = min(_DEGREE, len(centroids))
        centred = centroids - centroids.mean(axis=0)
        neighbours = []
        for rows in _chunk_indices(len(centroids), len(centroids)):
            distances = _squared_distances(centroids[rows], centroids)
            np.put_along_axis(
                distances,
                np.argsort(centred[rows] @ centred.T)[:, -_OUTWARD_EDGES:],
                -1,
                axis=1,
            )
            distances[np.arange(len(rows)), rows] = np.inf
            distances[np.arange(len(rows)), (rows + 1) % len(centroids)] = -1
            neighbours.append(
                np.argpartition(distances, degree - 1, axis=1)[:, :degree].copy()
            )
        return cls(centroids, np.concatenate(neighbours))

    def __len__(self) -> int:
        return len(self.centroids)

    def nearest(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return IDs and distances of the ``beam_width`` nearest centroids found by beam search, nearest first."""
        cells_per_row = (
            min(len(self), _stride(beam_width) * _DEGREE) * self.centroids.shape[1]
        )
        results = [
            self._walk(points[rows], min(beam_width, len(self)))
            for rows in _chunk_indices(len(points), cells_per_row)
        ]
        return np.concatenate([ids for ids, _ in results]), np.concatenate(
            [distances for _, distances in results]
        )

    def _walk(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized beam search, expanding each point's nearest few unexpanded centroids per step.

        Visited (point, centroid) pairs are encoded in one sorted array, so a step's cost depends on the pairs reached.
        """
        ids, distances = np.zeros((len(points), beam_width), np.int64), np.full(
            (len(points), beam_width), np.inf
        )
        in_frontier, point_ids = (
            np.zeros((len(points), beam_width), bool),
            np.arange(len(points))[:, None],
        )
        candidates = point_ids * len(self) + np.arange(
            0, len(self), -(-len(self) // _ENTRY_POINTS)
        )
        visited = np.array([len(points) * len(self)])
        while candidates.size:
            candidates = np.sort(candidates, axis=None)
            unvisited = candidates[
                (visited[np.searchsorted(visited, candidates)] != candidates)
                & (np.diff(candidates, prepend=-1) > 0)
            ]
            visited = np.sort(np.append(visited, unvisited), kind="stable")
            rows, new_ids = np.divmod(unvisited, len(self))
            cols = beam_width + np.arange(len(rows)) - np.searchsorted(rows, rows)
            pad_width = ((0, 0), (0, cols.max(initial=beam_width) + 1 - beam_width))
            ids, in_frontier = np.pad(ids, pad_width), np.pad(in_frontier, pad_width)
            distances = np.pad(distances, pad_width, constant_values=np.inf)
            diffs = points[rows]
            diffs -= self.centroids[new_ids]
            ids[rows, cols], in_frontier[rows, cols] = new_ids, True
            distances[rows, cols] = np.einsum("ij,ij->i", diffs, diffs)
            top_k = np.argsort(distances, axis=1, kind="stable")[:, :beam_width]
            ids, distances, in_frontier = (
                array[point_ids, top_k] for array in (ids, distances, in_frontier)
            )

            rows, cols = np.nonzero(
                in_frontier & (in_frontier.cumsum(axis=1) <= _stride(beam_width))
            )
            in_frontier[rows, cols] = False
            candidates = rows[:, None] * len(self) + self.neighbours[ids[rows, cols]]
        return ids, np.sqrt(distances)


def fit_balanced_centroids(sample: np.ndarray, n_clusters: int) -> np.ndarray:
    """Return at most ``n_clusters`` distinct centroids that divide the sample into clusters of similar size."""
    rng = np.random.default_rng(0)
    mean = sample.mean(axis=0)
    centred = sample - mean
    centroids = _split_evenly(centred, n_clusters, rng)
    for _ in range(_REFINEMENTS):
        centroids = _refine_centroids(centred, centroids, n_clusters, rng)
    return np.unique(centroids + mean, axis=0)


def pairwise_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return Euclidean distances to a small set of centroids, centring first to keep precision in tight clusters."""
    mean = centroids.mean(axis=0)
    return np.sqrt(np.maximum(_squared_distances(points - mean, centroids - mean), 0))


def _stride(beam_width: int) -> int:
    return -(-beam_width // 4)


def _chunk_indices(n_rows: int, cells_per_row: int) -> list[np.ndarray]:
    return np.array_split(
        np.arange(n_rows),
        min(n_rows, -(-n_rows * cells_per_row // _MAX_CELLS_PER_CHUNK)),
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def _split_evenly(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Compute centroids by balanced bisecting k-means, sizing each half in proportion to its cluster count."""
    n_clusters = min(n_clusters, len(points))
    if n_clusters == 1:
        return points.mean(axis=0, keepdims=True)
    split = len(points) * (n_clusters // 2) // n_clusters
    order = rng.permutation(len(points))
    for _ in range(_SPLIT_STEPS):
        order = np.argpartition(
            points
            @ (points[order[split:]].mean(axis=0) - points[order[:split]].mean(axis=0)),
            split,
        )
    halves = (points[order[:split]], n_clusters // 2), (
        points[order[split:]],
        n_clusters - n_clusters // 2,
    )
    return np.concatenate(
        [_split_evenly(half, n_subclusters, rng) for half, n_subclusters in halves]
    )


def _refine_centroids(
    points: np.ndarray, centroids: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Run one Lloyd iteration to correct cluster boundaries fixed by early hierarchical splits.

    Oversized clusters are split in two, and the smallest clusters are dropped to stay within ``n_clusters``.
    """
    chunks = _chunk_indices(len(points), len(centroids))
    assignments = np.concatenate(
        [_squared_distances(points[rows], centroids).argmin(axis=1) for rows in chunks]
    )
    clusters = np.split(
        np.argsort(assignments, kind="stable"), np.cumsum(np.bincount(assignments))
    )
    new_centroids = [
        np.unique(
            _split_evenly(
                points[members],
                1 + (len(members) * n_clusters > _OVERSIZE_FACTOR * len(points)),
                rng,
            ),
            axis=0,
        )
        for members in sorted(filter(len, clusters), key=len, reverse=True)
    ]
    return np.concatenate(new_centroids)[:n_clusters]
