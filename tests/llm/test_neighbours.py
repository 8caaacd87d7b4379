import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import rows_of
from tests.llm.samples import create_df, stored, with_conflicting_columns
from viewmart.llm import neighbours, queries, vector_tile
from viewmart.llm.centroid_graph import CentroidGraph
from viewmart.llm.posting_lists import build_index

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})


def recall(
    results: list[tuple], vectors: np.ndarray, query_ids: range, k: int
) -> float:
    """Return recall@k, asserting that each query has k results with exact scores in rank order."""
    hits = 0
    for query_id in query_ids:
        scores = np.cumsum(
            vectors.astype(float) * vectors[query_id].astype(float), axis=1
        )[:, -1]
        ranks, ids, actual_scores = zip(
            *sorted(row[1:] for row in results if row[0] == query_id)
        )
        assert (
            ranks == tuple(range(1, k + 1))
            and list(actual_scores) == scores[list(ids)].tolist()
        )
        assert list(ids) == sorted(
            set(ids) - {query_id}, key=lambda id_: (-scores[id_], id_)
        )
        hits += len(
            set(ids)
            & set(
                [
                    id_
                    for id_ in np.argsort(-scores, kind="stable")[: k + 1]
                    if id_ != query_id
                ][:k]
            )
        )
    return hits / (k * len(query_ids))


def test_recall_on_clustered_vectors_with_varying_norms_and_duplicates(cluster_like):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(40, 16))[rng.integers(40, size=9000)] + 0.4 * rng.normal(
        size=(9000, 16)
    )
    vectors = (vectors * rng.uniform(0.7, 1.3, (9000, 1))).astype(np.float32)
    vectors[::3] = 1.5 * vectors[0]
    vectors_df = create_df(
        cluster_like, list(enumerate(vectors.tolist())), VECTOR_SCHEMA
    )
    index = build_index(vectors_df, sample_size=4000, boundary_ratio=1.2)
    pruning = neighbours.tune_pruning(index, vectors_df.filter("vec_id % 50 = 1"), 10)
    results = rows_of(
        neighbours.search(index, vectors_df.filter("vec_id % 50 = 0"), 10, pruning)
    )
    assert (
        recall(results, vectors, range(0, 9000, 50), 10) >= 0.9
        and pruning.recall >= 0.96
    )
    assert index.postings.filter("is_home").count() == 9000 < index.postings.count()
    small_tiles_df = neighbours.search(
        index, vectors_df.filter("vec_id % 50 = 0"), 10, pruning, tile_rows=50
    )
    assert sorted(rows_of(small_tiles_df)) == sorted(results)


def test_posting_list_size_is_bounded_with_too_few_top_level_centroids(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(30, 8))[rng.integers(30, size=6000)] + 0.3 * rng.normal(
        size=(6000, 8)
    )
    vectors = vectors.astype(np.float32)
    vectors_df = create_df(
        spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA
    ).coalesce(2)
    index = build_index(vectors_df, list_size=16, sample_size=2)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    sizes = [size for _, size in index.postings.groupBy("list").count().collect()]
    assert (
        len(index.splits) >= 2
        and max(sizes) <= 32
        and index.postings.filter("is_home").count() == 6000
    )
    pruning = neighbours.tune_pruning(index, queries_df, 10)
    assert pruning.beam < len(sizes) / 3
    assert (
        recall(
            rows_of(neighbours.search(index, queries_df, 10, pruning)),
            vectors,
            range(0, 6000, 20),
            10,
        )
        >= 0.9
    )


def test_graph_search_allocates_no_memory_for_unvisited_centroids():
    node_ids = np.arange(1 << 19, dtype=np.int32)
    edge_offsets = 1 << np.arange(16, dtype=np.int32)
    graph = CentroidGraph(
        np.c_[node_ids].astype(float),
        (np.c_[node_ids] + np.r_[edge_offsets, -edge_offsets]) % len(node_ids),
    )
    tracemalloc.start()
    nearest_ids, _ = graph.nearest(np.array([[123_456.2]]), 4)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        nearest_ids[0, :2].tolist() == [123_456, 123_457]
        and peak_bytes < len(node_ids) / 4
    )


def test_search_caps_duplicate_vector_candidates(spark, monkeypatch):
    vectors = np.random.default_rng(2).normal(size=(3000, 8)).astype(np.float32)
    vectors[::3] = 5 * vectors[0]
    vectors_df = create_df(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    candidate_dfs = []
    original_map_tiles = neighbours.map_tiles
    monkeypatch.setattr(
        neighbours,
        "map_tiles",
        lambda *args: candidate_dfs.append(args[1].rows) or original_map_tiles(*args),
    )
    index = build_index(vectors_df)
    no_pruning = neighbours.PruningSettings(64, np.inf)
    results = rows_of(
        neighbours.search(index, vectors_df.filter("vec_id % 20 = 0"), 25, no_pruning)
    )
    assert recall(results, vectors, range(0, 3000, 20), 25) == 1
    assert {
        row.vec_id for row in candidate_dfs[0].filter("vec_id % 3 = 0").collect()
    } == set(range(0, 3 * 26, 3))


def test_search_scans_only_probed_posting_lists_and_deduplicates_replicas():
    probes = pa.table(
        {
            "query_id": [1, 2],
            "query": [[1.0], [1.0]],
            "floor": [-np.inf, 4.0],
            "lists": [[7, 8], [8, 9]],
        }
    )
    ids = [1, 2, 3, 3, 4, 5]
    postings = pa.table(
        {
            "list": [7, 7, 7, 8, 9, 9],
            "vec_id": ids,
            "embedding": [[float(id_)] for id_ in ids],
        }
    )
    results = vector_tile.search_posting_lists(probes, postings, 1, 3).to_pydict()
    assert list(zip(*results.values())) == [
        (1, 3, 3.0),
        (1, 2, 2.0),
        (2, 5, 5.0),
        (2, 4, 4.0),
    ]
    assert not vector_tile.search_posting_lists(probes[:0], postings, 1, 3)
    assert not vector_tile.search_posting_lists(probes, postings[:0], 1, 3)


def test_graph_finds_nearest_centroid_and_clusters_are_balanced():
    points = np.random.default_rng(1).normal(size=(12_000, 8))
    graph = CentroidGraph.fit(points, 300)
    nearest = np.array(
        [np.linalg.norm(points - centroid, axis=1) for centroid in graph.centroids]
    ).argmin(axis=0)
    assert (graph.nearest(points, 12)[0][:, 0] == nearest).mean() > 0.99
    assert np.bincount(nearest).max() < 2.5 * 40


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("inf"), 1],
    ]
    rows = [
        (0, [1, 2]),
        (1, [3, 0]),
        (1, [3, 0]),
        (2, [3]),
        (3, [-1, -1]),
        (None, [9, 9]),
        *enumerate(invalid_vectors, 4),
    ]
    for input_rows, expected in [
        (rows, [(0, 1, 1, 3), (0, 2, 2, 3), (0, 3, 3, -3)]),
        (rows[:1], []),
        ([], []),
    ]:
        vectors_df = with_conflicting_columns(
            create_df(spark, input_rows, VECTOR_SCHEMA)
        )
        index = build_index(vectors_df)
        queries_df = vectors_df.filter("vec_id = 0 OR vec_id > 3")
        assert (
            rows_of(
                neighbours.search(
                    index,
                    queries_df,
                    20,
                    neighbours.tune_pruning(index, queries_df, 20),
                )
            )
            == expected
        )


def test_query_meets_target_recall(spark, small_folder):
    vectors = np.array(
        [
            vector
            for _, vector in sorted(
                stored(small_folder, "embeddings", "vec_id", "embedding")
            )
        ]
    )
    results = rows_of(queries.nearest_vectors(spark, small_folder))
    assert recall(results, vectors, range(0, len(vectors), 20), 20) == pytest.approx(
        1, abs=0.05
    )
