"""Score one vector search tile: a bounded number of queries against a bounded number of postings.

Queries have query_id, ``query`` and ``floor``, the minimum useful score. Postings have vec_id and embedding.
Results have query_id, vec_id and score, with at most ``k`` rows per query, excluding the query's own id.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SCORES_PER_BATCH = 1 << 20

Rows = pa.Table | pa.RecordBatch
SearchHits = tuple[np.ndarray, np.ndarray, np.ndarray]


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert vectors to a matrix with one zero-padded row per vector."""
    padded = pc.list_slice(vectors, 0, dimensions, return_fixed_size_list=True)
    return np.asarray(pc.list_flatten(padded).fill_null(0), dtype).reshape(
        -1, dimensions
    )


def search_posting_lists(
    queries: pa.Table, postings: pa.Table, dimensions: int, k: int
) -> pa.RecordBatch:
    """Return each query's top ``k`` matches among the postings whose ``list`` is in the query's ``lists``."""
    lists = queries["lists"].combine_chunks()
    query_indices = pc.list_parent_indices(lists).to_numpy()
    postings_by_list = _group_indices_by_value(np.asarray(postings["list"]))
    probes_by_list = _group_indices_by_value(lists.flatten().to_numpy())
    groups = (
        (query_indices[probes_by_list[list_id]], postings_by_list[list_id])
        for list_id in probes_by_list.keys() & postings_by_list.keys()
    )
    return _search_top_k(queries, postings, groups, dimensions, k)


def search_all_postings(
    queries: Rows, postings: Rows, dimensions: int, k: int
) -> pa.RecordBatch:
    """Return each query's top ``k`` matches among all postings. Requires at least one posting."""
    return _search_top_k(
        queries,
        postings,
        [(np.arange(queries.num_rows), np.arange(postings.num_rows))],
        dimensions,
        k,
    )


def _group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return dict(zip(distinct.tolist(), np.split(order, starts[1:])))


def _search_top_k(
    queries: Rows,
    postings: Rows,
    groups: Iterable[tuple[np.ndarray, np.ndarray]],
    dimensions: int,
    k: int,
) -> pa.RecordBatch:
    query_ids, min_scores, vec_ids = map(
        np.asarray, (queries["query_id"], queries["floor"], postings["vec_id"])
    )
    query_vectors = as_matrix(queries["query"], dimensions)
    posting_vectors = as_matrix(postings["embedding"], dimensions)
    hits = [(query_ids[:0], vec_ids[:0], min_scores[:0])]
    num_buffered = 0
    for query_indices, posting_indices in groups:
        ids = vec_ids[posting_indices]
        components = posting_vectors[posting_indices].T.copy()
        for batch in np.array_split(
            query_indices,
            len(query_indices) * len(posting_indices) // _SCORES_PER_BATCH + 1,
        ):
            # Request k + 1 candidates because one may be the query's own vector.
            rows, columns, scores = _shortlist_candidates(
                query_vectors[batch], min_scores[batch], components, k + 1
            )
            hits.append((query_ids[batch[rows]], ids[columns], scores))
            if (num_buffered := num_buffered + len(scores)) >= _SCORES_PER_BATCH:
                hits, num_buffered = [_select_top_k(hits, k)], 0
    return pa.record_batch(
        list(_select_top_k(hits, k)), names=["query_id", "vec_id", "score"]
    )


def _shortlist_candidates(
    query_vectors: np.ndarray, min_scores: np.ndarray, components: np.ndarray, k: int
) -> SearchHits:
    """Return the row, column and exact score of candidates that could reach a query's minimum score and top ``k``.

    Matrix multiplication may round identical vectors differently, so it only selects candidates, which are rescored.
    """
    approx_scores = query_vectors @ components
    error_bound = (
        4
        * len(components)
        * np.finfo(float).eps
        * (np.abs(query_vectors) @ np.abs(components).max(axis=1))
    )
    is_candidate = approx_scores >= (min_scores - error_bound)[:, None]
    if len(rows_to_prune := np.flatnonzero(np.count_nonzero(is_candidate, axis=1) > k)):
        cutoffs = (
            np.partition(approx_scores[rows_to_prune], -k, axis=1)[:, -k]
            - error_bound[rows_to_prune]
        )
        is_candidate[rows_to_prune] &= approx_scores[rows_to_prune] >= cutoffs[:, None]
    rows, columns = np.divmod(np.flatnonzero(is_candidate), is_candidate.shape[1])
    return (
        rows,
        columns,
        sum(
            query_values[rows] * posting_values[columns]
            for query_values, posting_values in zip(query_vectors.T, components)
        ),
    )


def _select_top_k(hits: list[SearchHits], k: int) -> SearchHits:
    query_ids, vec_ids, scores = map(np.concatenate, zip(*hits))
    order = np.lexsort((vec_ids, -scores, query_ids))
    is_valid = query_ids[order] != vec_ids[order]
    is_valid[1:] &= (np.diff(query_ids[order]) | np.diff(vec_ids[order])) != 0
    order = order[is_valid]
    top_indices = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return query_ids[top_indices], vec_ids[top_indices], scores[top_indices]
