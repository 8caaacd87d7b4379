"""Viewer segmentation: k-means over each viewer's share of views per genre.

Centroids are initialized deterministically from the data, not from a random sample, so segments are independent of
partitioning and their ids are stable: segment 0 is the generalist segment, and each other one favours a single genre.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmart.functions.expressions import array_literal, literal, named_columns
from viewmart.operators.skew import lookup_join
from viewmart.sources.scratch import materialize, materialize_with_metrics
from viewmart.star import Star

_CONVERGENCE_TOLERANCE = 1e-3
_DISTANCE_TOLERANCE = 1e-14
# Scale shares to integers so that their sums do not depend on row order.
_SCALED_SHARE_SQL = "CAST(round(share * 1e8) AS BIGINT)"


@dataclass(frozen=True)
class _Centroids:
    """Scaled share sums (``points``) per genre and segment. Dividing them by ``totals`` gives the centroids."""

    table: DataFrame
    totals: list[int]
    squared_lengths: list[float]

    @property
    def fit(self) -> float:
        """Fit score that increases as the within-cluster sum of squares decreases."""
        return sum(
            total * squared_norm
            for total, squared_norm in zip(self.totals, self.squared_lengths)
        )


def viewer_segments(star: Star, k: int = 6, max_iterations: int = 20) -> DataFrame:
    """Assign each viewer a segment from 0 to ``k`` - 1. No segment is empty given at least ``k`` distinct share vectors.

    Genre is free text with unbounded cardinality, so share vectors and centroids are stored as sparse tables.
    """
    genres = star.dim_title.groupBy("genre").agg(
        *named_columns(genre_id="min(title_id)")
    )
    view_counts = materialize(
        star.summarize("user_id", "genre").selectExpr(
            "user_id", "genre", "view_count AS views"
        )
    )
    genre_shares = materialize(
        lookup_join(view_counts, genres, "genre", spread_by="user_id")
        .selectExpr("*", "sum(views) OVER (PARTITION BY user_id) AS view_count")
        .selectExpr("user_id", "view_count", "genre_id", "views / view_count AS share")
    )
    centroids = _run_kmeans(
        genre_shares, _init_centroids(genre_shares, k), max_iterations
    )
    return _assign_segments(genre_shares, centroids).select(
        "user_id", "view_count", "segment"
    )


def _compute_centroids(scaled_shares: DataFrame, k: int) -> _Centroids:
    """Aggregate (segment, genre_id, points) rows into centroids."""
    segment_sums_sql = ", ".join(
        f"sum(if(segment = {segment}, points, 0))" for segment in range(k)
    )
    table, metrics = materialize_with_metrics(
        scaled_shares.groupBy("genre_id").agg(
            *named_columns(points=f"array({segment_sums_sql})")
        ),
        **{f"total_{segment}": f"sum(points[{segment}])" for segment in range(k)},
        **{
            f"square_{segment}": f"sum(CAST(points[{segment}] AS DECIMAL(19)) * points[{segment}])"
            for segment in range(k)
        },
    )
    totals = [metrics[f"total_{segment}"] or 0 for segment in range(k)]
    squared_norms = [
        int(metrics[f"square_{segment}"] or 0) / (total**2 or 1)
        for segment, total in enumerate(totals)
    ]
    return _Centroids(table, totals, squared_norms)


def _init_centroids(genre_shares: DataFrame, k: int) -> _Centroids:
    genre_totals, metrics = materialize_with_metrics(
        genre_shares.groupBy("genre_id").agg(
            *named_columns(points=f"sum({_SCALED_SHARE_SQL})")
        ),
        total="coalesce(sum(points), 0)",
    )
    top_genre_ids = [
        row.genre_id
        for row in genre_totals.orderBy(F.desc("points"), "genre_id").take(k - 1)
    ]
    is_segment_genre = f"segment > 0 AND segment = array_position(CAST({array_literal(top_genre_ids)} AS ARRAY<BIGINT>), genre_id)"
    replicated = genre_totals.selectExpr(
        "*", f"explode(sequence(0, {k - 1})) AS segment"
    )
    return _compute_centroids(
        replicated.withColumn(
            "points", F.expr(f"points + if({is_segment_genre}, {metrics['total']}, 0)")
        ),
        k,
    )


def _run_kmeans(
    genre_shares: DataFrame, centroids: _Centroids, max_iterations: int
) -> _Centroids:
    """Run Lloyd's algorithm, reseeding an empty cluster with the viewer farthest from their centroid."""
    k, fit_history = len(centroids.totals), [0.0]
    for _ in range(k * max_iterations):
        assignments = _assign_segments(genre_shares, centroids)
        new_centroids = _compute_centroids(
            assignments.selectExpr("segment", "inline(mix)"), k
        )
        if all(new_centroids.totals):
            fit_history.append(new_centroids.fit)
            if (
                len(fit_history) > max_iterations
                or fit_history[-1] - fit_history[-2]
                < _CONVERGENCE_TOLERANCE * fit_history[-1]
            ):
                break
            centroids = new_centroids
            continue
        farthest = (
            assignments.select("user_id", "distance")
            .orderBy(F.desc("distance"), "user_id")
            .first()
        )
        if farthest is None or farthest.distance < _DISTANCE_TOLERANCE:
            break
        empty_segment = new_centroids.totals.index(0)
        centroid_rows = centroids.table.selectExpr(
            "posexplode(points) AS (segment, points)", "genre_id"
        )
        reseeded_rows = genre_shares.filter(f"user_id = {farthest.user_id}").selectExpr(
            str(empty_segment), _SCALED_SHARE_SQL, "genre_id"
        )
        centroids = _compute_centroids(
            centroid_rows.filter(f"segment != {empty_segment}").union(reseeded_rows), k
        )
    return centroids


def _assign_segments(genre_shares: DataFrame, centroids: _Centroids) -> DataFrame:
    """Return each viewer's share vector (``mix``), nearest centroid (``segment``) and squared ``distance`` to it."""
    distance_exprs = (
        f"{literal(squared_norm)} + sum(CAST(share * (share - 2 * points[{segment}] / {total or 1}) * 1e18 AS BIGINT)) / 1e18"
        for segment, (total, squared_norm) in enumerate(
            zip(centroids.totals, centroids.squared_lengths)
        )
    )
    by_viewer = lookup_join(
        genre_shares, centroids.table, "genre_id", spread_by="user_id"
    ).groupBy("user_id", "view_count")
    viewer_distances = by_viewer.agg(
        *named_columns(
            distances=f"array({', '.join(distance_exprs)})",
            mix=f"collect_list(struct(genre_id, {_SCALED_SHARE_SQL} AS points))",
        )
    )
    nearest_segment_sql = (
        "CAST(array_position(distances, distance) - 1 AS INT) AS segment"
    )
    return viewer_distances.selectExpr(
        "*", "array_min(distances) AS distance", nearest_segment_sql
    )
