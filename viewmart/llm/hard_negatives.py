"""Hard-negative mining for contrastive training. Each triplet has an anchor, a positive with the same label, and a
negative with a different label that scores almost as high. A negative that scores as high as the positive is likely
to be mislabelled, so negatives are taken from a score window below it.

Vectors are quantised, so scores are exact integers and results do not depend on summation order. Rows are hashed
into shards and anchors into blocks, both bounded in size regardless of label or vector skew. Each task runs the
threshold algorithm for one block against one shard and emits only the top k rows per window.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmart.functions.expressions import named_columns
from viewmart.llm.threshold_search import SortedLists, ScoreWindow
from viewmart.llm.tiles import JoinSide, map_tiles
from viewmart.llm.vector_tile import as_matrix
from viewmart.operators.ordering import top_per_group
from viewmart.sources.scratch import materialize, materialize_with_metrics

_MAX_SCORE = 2**63 - 1
_SHARD_COMPONENTS = 1 << 21
_SEARCH_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(
        ("anchor_id", "positive_id", "positive_score", "vec_id", "score"), pa.int64()
    )
)


@dataclass(frozen=True)
class MiningSettings:
    """The number of ``positives`` per anchor and ``negatives`` per positive, and the score window for negatives.

    A negative scores between ``lowest_pct`` and ``highest_pct`` percent of its positive's score. Each component x is
    quantised to floor(``scale`` * x). Shard and block sizes bound task memory and runtime without affecting results.
    """

    positives: int = 5
    negatives: int = 3
    lowest_pct: int = 50
    highest_pct: int = 95
    scale: int = 256
    shard_rows: int = 16_384
    block_anchors: int = 512

    def __post_init__(self):
        counts = (
            self.positives,
            self.negatives,
            self.scale,
            self.shard_rows,
            self.block_anchors,
        )
        if min(counts) < 1 or not 0 <= self.lowest_pct <= self.highest_pct <= 100:
            raise ValueError(
                "counts, scale and sizes must be positive, and the percentages rise from 0 to 100"
            )


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: str = "true",
    settings: MiningSettings = MiningSettings(),
) -> DataFrame:
    """Return triplets as anchor_id, positive_id, rank (1-based), negative_id, positive_score and negative_score.

    ``vectors`` has columns vec_id, embedding and label, and ``is_anchor`` is a SQL predicate over its columns. Rows
    are ranked by descending inner product, with ties broken by lower id. An anchor's positives are the top-ranked
    other rows with the same label. A positive's negatives are the top-ranked rows with a different label in its
    score window. Positives without negatives are omitted.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Empty input returns no rows.
    Short vectors are zero-padded. Rows are deduplicated by id, keeping the greatest quantised vector.
    Other columns are ignored. Raises ValueError if vector norms are large enough that a score could overflow 64 bits.
    """
    quantised, metrics = materialize_with_metrics(
        _quantise_vectors(vectors, is_anchor, settings.scale),
        dimensions="greatest(max(size(vector)), 1)",
        own_score="coalesce(max(aggregate(vector, 0D, (total, value) -> total + pow(value, 2))), 0)",
    )
    if metrics["own_score"] > 0.99 * _MAX_SCORE:
        raise ValueError(
            f"at a scale of {settings.scale}, some scores would not fit 64 bits"
        )
    anchors = quantised.filter("is_anchor")
    dimensions = metrics["dimensions"]

    unbounded_window = _score_window("0L", "0L", f"-{_MAX_SCORE}L", f"{_MAX_SCORE}L")
    queries = anchors.selectExpr("*", f"array({unbounded_window}) AS windows")
    positives = _search_top_k(
        queries, quantised, settings.positives, dimensions, settings, own_label=True
    )

    percent = "CAST(score AS DECIMAL(19)) * {} / 100".format
    window = _score_window(
        "vec_id",
        "score",
        f"ceil({percent(settings.lowest_pct)})",
        f"floor({percent(settings.highest_pct)})",
    )
    windows = (
        positives.groupBy("anchor_id")
        .agg(*named_columns(windows=f"collect_list({window})"))
        .toDF("vec_id", "windows")
    )
    queries = materialize(anchors.join(windows, "vec_id"))
    negatives = _search_top_k(
        queries, quantised, settings.negatives, dimensions, settings, own_label=False
    )
    output_cols = named_columns(
        rank="position",
        negative_id="vec_id",
        positive_score="positive_score",
        negative_score="score",
    )
    return negatives.select("anchor_id", "positive_id", *output_cols)


def _quantise_vectors(vectors: DataFrame, is_anchor: str, scale: int) -> DataFrame:
    projected = vectors.selectExpr(
        "vec_id", "label", "embedding", f"({is_anchor}) IS TRUE AS is_anchor"
    )
    is_finite = "forall(embedding, value -> abs(value) < double('infinity'))"
    valid_rows = projected.filter(
        f"vec_id IS NOT NULL AND label IS NOT NULL AND {is_finite}"
    )
    vector_expr = (
        f"transform(embedding, value -> floor({scale} * CAST(value AS DOUBLE)))"
    )
    max_row = named_columns(
        row=f"max(struct({vector_expr} AS vector, CAST(label AS STRING) AS label, is_anchor))"
    )
    return (
        valid_rows.groupBy(*named_columns(vec_id="CAST(vec_id AS BIGINT)"))
        .agg(*max_row)
        .select("vec_id", "row.*")
    )


def _score_window(
    positive_id: str, positive_score: str, min_score: str, max_score: str
) -> str:
    bounds = (
        f"CAST({min_score} AS BIGINT) AS lowest, CAST({max_score} AS BIGINT) AS highest"
    )
    return f"struct({positive_id} AS positive_id, {positive_score} AS positive_score, {bounds})"


def _search_top_k(
    anchors: DataFrame,
    candidates: DataFrame,
    k: int,
    dimensions: int,
    settings: MiningSettings,
    *,
    own_label: bool,
) -> DataFrame:
    """Return the top ``k`` candidates in each of the anchors' ``windows``.

    Searches rows with the anchor's label if ``own_label`` is set, and rows with any other label otherwise.
    """

    def search_tile(block: pa.Table, shard: pa.Table) -> list[np.ndarray]:
        matches = _top_k_in_shard(block, shard, k, dimensions, own_label)
        return list(
            np.array(matches, np.int64).reshape(-1, len(_SEARCH_RESULT_SCHEMA)).T
        )

    anchors, candidates = (
        side.selectExpr("*", "xxhash64(label) AS pool")
        for side in (anchors, candidates)
    )
    blocks = JoinSide(anchors, "vec_id", settings.block_anchors)
    shards = JoinSide(
        candidates,
        "vec_id",
        min(settings.shard_rows, _SHARD_COMPONENTS // dimensions + 1),
    )
    matches = map_tiles(
        blocks,
        shards,
        "pool" if own_label else None,
        search_tile,
        _SEARCH_RESULT_SCHEMA,
    )
    return top_per_group(
        matches, ["anchor_id", "positive_id"], [F.desc("score"), "vec_id"], k
    )


def _top_k_in_shard(
    block: pa.Table, shard: pa.Table, k: int, dimensions: int, own_label: bool
) -> list[tuple]:
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    index = SortedLists(as_matrix(shard["vector"], dimensions, np.int64))
    distinct_labels = pc.unique(shard["label"])
    matches = []
    label_codes = pc.index_in(shard["label"], distinct_labels).to_numpy()
    for anchor_id, anchor_label_code, vector, windows in zip(
        block["vec_id"].to_pylist(),
        pc.index_in(block["label"], distinct_labels).fill_null(-1).to_pylist(),
        as_matrix(block["vector"], dimensions, np.int64),
        block["windows"].to_pylist(),
    ):
        is_eligible = (
            (label_codes == anchor_label_code) & (ids != anchor_id)
            if own_label
            else label_codes != anchor_label_code
        )
        result = index.search(
            vector,
            [ScoreWindow(window["lowest"], window["highest"]) for window in windows],
            k,
            is_eligible,
        )
        for window, top_k in zip(windows, result.best):
            query_fields = anchor_id, window["positive_id"], window["positive_score"]
            matches += [(*query_fields, ids[row], score) for score, row in top_k]
    return matches
