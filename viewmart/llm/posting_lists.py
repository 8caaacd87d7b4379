"""Build a vector index of balanced posting lists (Chen et al., "SPANN", 2021) and route queries to their lists.

Top-level centroids are held in an in-memory graph. Each vector is assigned to its nearest centroid's list, and
boundary vectors are replicated to several lists. Oversized lists are split recursively on the executors using child
centroids, so lists stay short regardless of table size. Child centroids stay in DataFrames.

Inputs need vec_id and embedding; other columns are ignored. Rows with a null id are dropped, as are vectors that are
null, zero or contain a null or non-finite component. Short vectors are zero-padded. Rows are deduplicated by id,
keeping the lexicographically greatest vector.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from viewmart.functions.expressions import named_columns, uniform
from viewmart.llm.centroid_graph import (
    CentroidGraph,
    fit_balanced_centroids,
    pairwise_distances,
)
from viewmart.llm.corpus import bounded_sample
from viewmart.llm.tiles import JoinSide, map_tiles
from viewmart.llm.vector_tile import as_matrix
from viewmart.llm.workers import map_batches
from viewmart.operators.ordering import top_per_group
from viewmart.operators.skew import lookup_join
from viewmart.sources.scratch import materialize, materialize_with_metrics

# A list id is its parent's id followed by this many bits. Top-level ids start high to avoid collisions across depths.
CHILD_BITS = 6
_FIRST_TOP_LIST_ID = 1 << 14
_MAX_DEPTH = (63 - _FIRST_TOP_LIST_ID.bit_length()) // CHILD_BITS

_TOP_LISTS = 8192
_SPLIT_SAMPLE_SIZE = 4096
_ASSIGNMENT_BEAM = 12
_TILE_ROWS = 8192
_TILE_COMPONENTS = 1 << 21
_PROBE_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "list": pa.int64(), "distance": pa.float64()}
)


@dataclass(frozen=True)
class SphereProjection:
    """Scales vectors by the maximum norm (``longest``) and lifts them onto the unit sphere with an extra coordinate.

    This reduces maximum inner product search to nearest-neighbour search (Bachrach et al., RecSys 2014).
    """

    dimensions: int
    longest: float

    @property
    def tile_rows(self) -> int:
        return min(_TILE_ROWS, _TILE_COMPONENTS // self.dimensions + 1)

    def lift(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        scaled = as_matrix(vectors, self.dimensions) / self.longest
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def lift_queries(self, queries: pa.Array | pa.ChunkedArray) -> np.ndarray:
        vectors = as_matrix(queries, self.dimensions)
        norms = np.hypot.reduce(vectors, axis=1, keepdims=True, initial=0)
        return np.pad(vectors / np.where(norms > 0, norms, 1), ((0, 0), (0, 1)))


@dataclass(frozen=True)
class PostingIndex:
    """The ``postings`` (vec_id, embedding, list, is_home) and the centroids that route to at most ``lists`` lists.

    ``graph`` holds the top-level centroids. ``splits`` has one DataFrame per level of split lists and their child centroids.
    """

    postings: DataFrame
    graph: Broadcast
    splits: list[DataFrame]
    lists: int
    sphere: SphereProjection


@dataclass(frozen=True)
class _Replication:
    """Assigns a vector to at most ``lists`` nearest centroids, each within ``ratio`` times the minimum distance."""

    lists: int
    ratio: float

    def post(
        self,
        vectors: pa.Table | pa.RecordBatch,
        list_ids: np.ndarray,
        distances: np.ndarray,
    ) -> list:
        """Return the posting columns given each vector's list ids, nearest first. Replicas are not replicated again."""
        is_primary = np.asarray(vectors["is_home"])
        is_assigned = distances[:, : self.lists] <= self.ratio * distances[:, :1]
        is_assigned[~is_primary, 1:] = False
        row_indices, ranks = np.nonzero(is_assigned)
        copies = vectors.select(["vec_id", "embedding"]).take(row_indices)
        return [
            *copies.columns,
            list_ids[row_indices, ranks],
            is_primary[row_indices] & (ranks == 0),
        ]


def build_index(
    vectors: DataFrame,
    *,
    list_size: int = 128,
    sample_size: int = 65_536,
    replicas: int = 4,
    boundary_ratio: float = 1.01,
) -> PostingIndex:
    """Index all vectors in lists of at most ``2 * list_size`` distinct vectors. Empty input returns an empty index.

    Top-level centroids are fitted on a hash-based sample of at most ``sample_size`` vectors.
    """
    vectors, metrics = materialize_with_metrics(
        clean_vectors(vectors),
        count="count(*)",
        dimensions="coalesce(max(size(embedding)), 1)",
        longest="coalesce(max(aggregate(embedding, 0D, (length, value) -> hypot(length, value))), 1)",
    )
    projection = SphereProjection(metrics["dimensions"], metrics["longest"])
    replication = _Replication(replicas, boundary_ratio)
    sample = bounded_sample(vectors, "vec_id", sample_size, metrics["count"]).toArrow()[
        "embedding"
    ]
    points = (
        projection.lift(sample)
        if metrics["count"]
        else np.zeros((1, projection.dimensions + 1))
    )
    top_centroids = CentroidGraph.fit(
        points, min(metrics["count"] // list_size + 1, _TOP_LISTS)
    )
    graph = vectors.sparkSession.sparkContext.broadcast(top_centroids)

    def assign_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        centroid_ids, distances = graph.value.nearest(
            projection.lift(batch["embedding"]), max(_ASSIGNMENT_BEAM, replicas)
        )
        return pa.record_batch(
            replication.post(batch, _FIRST_TOP_LIST_ID + centroid_ids, distances),
            names=batch.column_names,
        )

    unassigned = vectors.selectExpr("*", "0L AS list", "true AS is_home")
    postings = materialize(map_batches(unassigned, assign_batch, unassigned.schema))
    splits = []
    max_lists = len(top_centroids)
    for depth in range(_MAX_DEPTH):
        sizes = postings.groupBy("list").agg(
            *named_columns(kinds="count(DISTINCT xxhash64(embedding))")
        )
        oversized, metrics = materialize_with_metrics(
            sizes.where(f"kinds > {2 * list_size}"), count="count(*)"
        )
        if not metrics["count"]:
            break
        members = lookup_join(postings, oversized, "list", spread_by="vec_id")
        splits.append(
            materialize(
                _fit_child_centroids(members, projection, list_size, seed=depth)
            )
        )
        reassigned = _assign_to_child_lists(
            members.select(postings.columns), splits[-1], projection, replication
        )
        postings = materialize(
            reassigned.unionByName(
                lookup_join(
                    postings, oversized, "list", "left_anti", spread_by="vec_id"
                )
            )
        )
        max_lists += metrics["count"] << CHILD_BITS
    return PostingIndex(postings, graph, splits, max_lists, projection)


def find_nearest_lists(
    index: PostingIndex, queries: DataFrame, beam_width: int
) -> DataFrame:
    """Return the ``beam_width`` nearest lists found by beam search, with distances, for each (query_id, query) row."""
    graph, projection = index.graph, index.sphere

    def build_probe_columns(
        query_batch: pa.Table | pa.RecordBatch,
        list_ids: np.ndarray,
        distances: np.ndarray,
    ) -> list[np.ndarray]:
        return [
            column.ravel()
            for column in np.broadcast_arrays(
                np.c_[query_batch["query_id"]], list_ids, distances
            )
        ]

    def search_top_level(batch: pa.RecordBatch) -> pa.RecordBatch:
        centroid_ids, distances = graph.value.nearest(
            projection.lift_queries(batch["query"]), beam_width
        )
        return pa.record_batch(
            build_probe_columns(batch, _FIRST_TOP_LIST_ID + centroid_ids, distances),
            _PROBE_SCHEMA,
        )

    def score_children(query_batch: pa.Table, split: pa.Table) -> list[np.ndarray]:
        return build_probe_columns(
            query_batch,
            *_compute_child_distances(
                projection.lift_queries(query_batch["query"]), split
            ),
        )

    frontier = map_batches(
        queries, search_top_level, "query_id long, list long, distance double"
    )
    for splits in index.splits:
        split_flags = splits.selectExpr("list", "true AS is_split")
        frontier = lookup_join(
            materialize(frontier), split_flags, "list", "left", spread_by="query_id"
        )
        query_side = JoinSide(
            frontier.where("is_split").join(queries, "query_id"),
            "query_id",
            projection.tile_rows,
        )
        child_probes = map_tiles(
            query_side,
            JoinSide(splits, "list", 1),
            "list",
            score_children,
            _PROBE_SCHEMA,
        )
        candidates = child_probes.union(
            frontier.where("is_split IS NULL").select(_PROBE_SCHEMA.names)
        )
        frontier = top_per_group(
            candidates, ["query_id"], ["distance", "list"], beam_width
        ).drop("position")
    return frontier


def clean_vectors(vectors: DataFrame) -> DataFrame:
    is_valid = "forall(embedding, value -> abs(value) < double('infinity')) AND exists(embedding, value -> value != 0)"
    valid_vectors = vectors.select("vec_id", "embedding").where(
        f"vec_id IS NOT NULL AND {is_valid}"
    )
    return valid_vectors.groupBy(*named_columns(vec_id="CAST(vec_id AS BIGINT)")).agg(
        *named_columns(embedding="max(embedding)")
    )


def _fit_child_centroids(
    members: DataFrame, projection: SphereProjection, list_size: int, seed: int
) -> DataFrame:
    """Fit each list's child ``centroids`` on a sample of up to a few thousand vectors. ``kinds`` is its distinct count."""

    def fit_centroids(sample: pa.Table) -> pa.Table:
        num_children = min(-(-sample["kinds"][0].as_py() // list_size), 1 << CHILD_BITS)
        centroids = fit_balanced_centroids(
            projection.lift(sample.sort_by("draw")["embedding"]), num_children
        )
        return pa.table({"list": sample["list"][:1], "centroids": [centroids.ravel()]})

    with_random_draw = members.selectExpr(
        "list", "kinds", "embedding", f"{uniform(seed, 'embedding')} AS draw"
    )
    sample = with_random_draw.where(f"draw * kinds < {_SPLIT_SAMPLE_SIZE}").distinct()
    return sample.groupBy("list").applyInArrow(
        fit_centroids, "list long, centroids array<double>"
    )


def _assign_to_child_lists(
    members: DataFrame,
    splits: DataFrame,
    projection: SphereProjection,
    replication: _Replication,
) -> DataFrame:
    def assign_tile(tile: pa.Table, split: pa.Table) -> list:
        child_ids, distances = _compute_child_distances(
            projection.lift(tile["embedding"]), split
        )
        return replication.post(
            tile, child_ids[np.argsort(distances, kind="stable")], np.sort(distances)
        )

    vector_side = JoinSide(members, "vec_id", projection.tile_rows)
    return map_tiles(
        vector_side,
        JoinSide(splits, "list", 1),
        "list",
        assign_tile,
        to_arrow_schema(members.schema),
    )


def _compute_child_distances(
    points: np.ndarray, split: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return a split list's child ids and the distance from each point to each child centroid."""
    centroids = split["centroids"][0].values.to_numpy().reshape(-1, points.shape[1])
    return (split["list"][0].as_py() << CHILD_BITS) + np.arange(
        len(centroids)
    ), pairwise_distances(points, centroids)
