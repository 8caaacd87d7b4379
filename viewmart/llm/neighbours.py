"""Approximate nearest neighbour search by inner product over the index built by ``posting_lists``.

A query probes the posting lists whose centroid distance is within a given ratio of its nearest centroid's distance.
The ratio is tuned by measuring recall against brute-force search, so it adapts to how clustered the data is. Queries
are cleaned in the same way as indexed vectors. Scores are summed in double precision, in component order.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from viewmart.functions.expressions import named_columns
from viewmart.llm.corpus import bounded_sample
from viewmart.llm.posting_lists import (
    CHILD_BITS,
    PostingIndex,
    find_nearest_lists,
    clean_vectors,
)
from viewmart.llm.tiles import JoinSide, map_tiles
from viewmart.llm.vector_tile import search_posting_lists, search_all_postings
from viewmart.llm.workers import map_batches
from viewmart.operators.ordering import top_per_group
from viewmart.operators.skew import lookup_join
from viewmart.sources.scratch import materialize, materialize_with_metrics

_NARROWEST_BEAM = 32
_FIRST_LISTS = 16
# Smoothing term added to distances before taking ratios, since a query among its duplicates has a nearest distance of 0.
_SOFTENING = 0.5
_FOUND = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class PruningSettings:
    """Beam width (centroids per query), maximum distance ratio to the nearest centroid, and measured recall."""

    beam: int
    ratio: float
    recall: float | None = None


def tune_pruning(
    index: PostingIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.96,
    sample_size: int = 256,
) -> PruningSettings:
    """Find the tightest pruning that meets the target recall for ``sample_size`` queries against all vectors."""
    queries, metrics = materialize_with_metrics(
        clean_vectors(queries), count="count(*)"
    )
    sample = materialize(
        bounded_sample(queries, "vec_id", sample_size, metrics["count"], seed=1)
    )
    ground_truth = exact_search(index, sample.toArrow(), k).select("query_id", "vec_id")
    true_postings = materialize(
        index.postings.join(F.broadcast(ground_truth), "vec_id").select(
            "query_id", "vec_id", "list"
        )
    )
    beam = max(_NARROWEST_BEAM, k + 1)
    while True:
        joined = true_postings.join(
            _rank_probes(index, sample.toDF("query_id", "query"), beam),
            ["query_id", "list"],
            "left",
        )
        ratios = joined.groupBy("query_id", "vec_id").agg(
            *named_columns(needed="coalesce(min(ratio), double('infinity'))")
        )
        required_ratios = np.sort(ratios.toArrow()["needed"])
        if not len(required_ratios):
            return PruningSettings(beam, 1.0)
        # The beam may use half of the miss budget, leaving the rest for the ratio threshold.
        miss_rate = np.isinf(required_ratios).mean()
        max_miss_rate = (1 - target_recall) / 2
        if miss_rate <= max_miss_rate or beam >= index.lists:
            ratio = float(
                required_ratios[int(np.ceil(target_recall * len(required_ratios))) - 1]
            )
            return PruningSettings(
                beam, ratio, float((required_ratios <= ratio).mean())
            )
        beam *= 4 if miss_rate > 8 * max_miss_rate else 2


def search(
    index: PostingIndex,
    queries: DataFrame,
    k: int,
    pruning: PruningSettings,
    *,
    tile_rows: int | None = None,
) -> DataFrame:
    """Return each query's approximate top ``k``, excluding its own id, as query_id, rank (from 1), vec_id and score.

    Ties go to the lower id. A first pass scans the query's nearest lists, and a second pass over the others emits only
    candidates that could improve on those results. A query with fewer than ``k`` first-pass results scans its whole
    beam. Sibling lists share a join key, ``shelf``, so each pass sends a query to that group only once. Groups are
    split into tiles of about ``tile_rows`` rows per side, which does not affect the results.
    """
    dimensions, tile_rows = index.sphere.dimensions, tile_rows or index.sphere.tile_rows
    join_key = named_columns(shelf=f"shiftright(list, {CHILD_BITS})")
    postings_side = JoinSide(
        _prune_duplicate_postings(index.postings, k).select(
            "list", "vec_id", "embedding", *join_key
        ),
        "vec_id",
        tile_rows,
    )

    def search_tile(tile_queries: pa.Table, tile_postings: pa.Table) -> list[pa.Array]:
        return search_posting_lists(tile_queries, tile_postings, dimensions, k).columns

    def scan_lists(probes: DataFrame, min_score_expr: str) -> DataFrame:
        aggregates = named_columns(
            lists="collect_list(list)",
            floor=f"coalesce({min_score_expr}, double('-infinity'))",
        )
        routed_queries = materialize(
            probes.groupBy("query_id", *join_key).agg(*aggregates)
        ).join(queries, "query_id")
        return map_tiles(
            JoinSide(routed_queries, "query_id", tile_rows),
            postings_side,
            "shelf",
            search_tile,
            _FOUND,
        )

    queries = materialize(clean_vectors(queries).toDF("query_id", "query"))
    probes = materialize(_rank_probes(index, queries, pruning.beam))
    is_within_ratio = F.col("ratio") <= pruning.ratio
    is_first_pass = is_within_ratio & (F.col("position") <= _FIRST_LISTS)
    first_pass = materialize(_merge(scan_lists(probes.where(is_first_pass), "NULL"), k))
    remaining_probes = probes.where(~is_first_pass).join(
        first_pass.where(f"rank = {k}"), "query_id", "left"
    )
    second_pass = scan_lists(
        remaining_probes.where(is_within_ratio | F.isnull("score")), "max(score)"
    )
    return _merge(first_pass.drop("rank").union(second_pass), k)


def exact_search(index: PostingIndex, queries: pa.Table, k: int) -> DataFrame:
    """Run the brute-force equivalent of ``search`` for a small in-memory table of queries."""
    dimensions = index.sphere.dimensions
    min_scores = np.full(queries.num_rows, -np.inf)
    query_table = pa.table(
        {
            "query_id": queries["vec_id"],
            "query": queries["embedding"],
            "floor": min_scores,
        }
    )
    vectors = index.postings.where("is_home").select("vec_id", "embedding")
    found = map_batches(
        vectors,
        lambda batch: search_all_postings(query_table, batch, dimensions, k),
        from_arrow_schema(_FOUND),
    )
    return _merge(found, k)


def _rank_probes(index: PostingIndex, queries: DataFrame, beam: int) -> DataFrame:
    """Return each query's nearest lists with their ``position`` and distance ``ratio`` relative to the nearest."""
    window = "OVER (PARTITION BY query_id ORDER BY distance, list)"
    ratio = f"(distance + {_SOFTENING}) / (first(distance) {window} + {_SOFTENING})"
    ranking_columns = named_columns(position=f"row_number() {window}", ratio=ratio)
    return find_nearest_lists(index, queries, beam).select(
        "query_id", "list", *ranking_columns
    )


def _prune_duplicate_postings(postings: DataFrame, k: int) -> DataFrame:
    """Drop postings of duplicate vectors that cannot appear in any result.

    Clustering cannot separate identical vectors, so they skew one list. They tie for every query and ties go to the
    lower id, so only their ``k`` + 1 lowest ids can be returned. The approximate count only selects the lists to prune.
    """
    list_stats = postings.groupBy("list").agg(
        *named_columns(length="count(*)", kinds="approx_count_distinct(embedding, 0.2)")
    )
    skewed_lists, metrics = materialize_with_metrics(
        list_stats.where(f"length > 2 * kinds + {k}").select("list"), count="count(*)"
    )
    if not metrics["count"]:
        return postings
    skewed, non_skewed = (
        lookup_join(postings, skewed_lists, "list", how, spread_by="vec_id")
        for how in ("left_semi", "left_anti")
    )
    pruned = top_per_group(skewed, ["list", "embedding"], ["vec_id"], k + 1)
    return non_skewed.unionByName(materialize(pruned.drop("position")))


def _merge(found: DataFrame, k: int) -> DataFrame:
    """Return each query's deduplicated top ``k``. A vector in several lists has the same score and rank in each."""
    rank = (
        "dense_rank() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return (
        found.selectExpr("query_id", rank, "vec_id", "score")
        .where(f"rank <= {k}")
        .distinct()
    )
