"""Exact self-join of documents on the Jaccard similarity of their word shingles, implemented as a metric-space join.

Documents with identical sets are deduplicated before the join and represented by their lowest id.
``assign_initial_regions`` groups the sets around initial pivots. A region too large for one task is recursively
partitioned into Voronoi regions around new pivots, replicating the sets in the triangle-inequality windows. Regions
that fit are partitioned further within their task. A large region that pivots cannot shrink, such as a dense cluster
of near duplicates, is split into bounded tiles, after the sets not linked to its pivot have been regrouped with
only their candidate matches.

A document's set holds the distinct ``shingle_words``-word n-grams of its full text, with A to Z lower-cased and
words split on ASCII whitespace. A shorter text is a single shingle. A null or blank text has an empty set and
matches nothing. Shingles are compared by 64-bit hash. Rows with a null doc_id are dropped and other columns are
ignored. Duplicate rows are each reported, and distinct texts that share an id are treated as separate documents.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmart.functions.expressions import named_columns
from viewmart.llm import voronoi
from viewmart.llm.components import find_component_roots
from viewmart.llm.corpus import pack_into_struct
from viewmart.llm.first_regions import (
    assign_initial_regions,
    assign_neighbourhoods,
    find_candidate_sets,
    probe_length,
    select_rarest_shingles,
)
from viewmart.llm.words import iter_shingle_sets
from viewmart.llm.workers import build_list_array, map_batches
from viewmart.operators.combine import union_all
from viewmart.operators.ordering import top_per_group
from viewmart.operators.skew import HotKeys, lookup_join, lookup_join_many
from viewmart.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_steps,
)

# A region that retains more than this fraction of its parent's load is not split again.
_STALLED_SHARE = 0.9
# Composite key that distinguishes documents even when doc_id is duplicated.
_IDENTITY = {
    "doc_id": "CAST(doc_id AS BIGINT)",
    "text_hash": "xxhash64(CAST(text AS STRING))",
}
# Salt for exact duplicate rows, which differ only in the partition they are read from.
_READER = "spark_partition_id()"


@dataclass(frozen=True)
class JoinSettings:
    """Similarity criteria and per-task limits on documents and shingles. The limits do not affect results."""

    shingle_words: int = 5
    min_similarity: float = 0.8
    region_documents: int = 512
    region_shingles: int = 1 << 20

    def __post_init__(self):
        if (
            not 0 < self.min_similarity <= 1
            or min(self.shingle_words, self.region_documents, self.region_shingles) < 1
        ):
            raise ValueError(
                "the similarity must lie in (0, 1], and all sizes must be positive"
            )

    @property
    def similarity(self) -> Fraction:
        return Fraction(self.min_similarity).limit_denominator(1_000_000)


def link_components(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return each document's doc_id, n_shingles and component_id, the lowest doc_id in its connected component.

    Two sets linked to their region's pivot are already connected and are not compared, so a tight cluster of near
    duplicates takes linear time. Near duplicates not linked to the pivot are compared, tile by tile, with those
    that share an edit with them or are short enough to be similar without one.
    Empty input returns no rows.
    """
    return _compute_components(documents, settings).selectExpr(
        "doc_id", "n_shingles", "first.doc_id AS component_id"
    )


def similar_pairs(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct sets (``left`` < ``right``) and a doc_id to ``representative`` mapping."""
    profiles, distinct_sets = _profile_shingle_sets(documents, settings)
    links = (
        _find_links(documents, profiles, distinct_sets, settings, spanning=False)
        .filter("left < right")
        .distinct()
    )
    lookups = {
        side: distinct_sets.selectExpr(
            f"set_id AS {side}", f"representative AS {side}_id"
        )
        for side in ("left", "right")
    }
    links = lookup_join_many(materialize(links), lookups, spread_by="left, right")
    links = links.selectExpr(
        "least(left_id, right_id) AS left", "greatest(left_id, right_id) AS right"
    )
    representatives = distinct_sets.select("digest", "representative")
    members = lookup_join(
        profiles.drop("probe"), representatives, "digest", "left", spread_by="set_id"
    )
    members = members.selectExpr(
        "doc_id", "coalesce(representative, doc_id) AS representative"
    )
    return links.filter("left < right"), members


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one row per connected component, the one with the lowest id. Rows with a null doc_id are retained.

    Ties are broken by lowest text hash, then by the row's string representation.
    """
    by_identity = _compute_components(documents, settings).groupBy(*_IDENTITY)
    flags = by_identity.agg(
        *named_columns(
            is_copy="any(struct(doc_id, text_hash) != first)",
            is_repeated="count(*) > 1",
        )
    )
    duplicates, metrics = materialize_with_metrics(
        flags.filter("is_copy OR is_repeated"), repeats="any(NOT is_copy)"
    )
    rows = pack_into_struct(documents, **_IDENTITY)
    join_keys = list(_IDENTITY)
    deduplicated = lookup_join(
        rows, duplicates, join_keys, "left_anti", spread_by=_READER
    )
    if metrics["repeats"]:
        ties = lookup_join(
            rows,
            duplicates.filter("NOT is_copy"),
            join_keys,
            "left_semi",
            spread_by=_READER,
        ).groupBy(join_keys)
        deduplicated = deduplicated.unionByName(
            ties.agg(*named_columns(row="min_by(row, CAST(row AS STRING))"))
        )
    return deduplicated.select("row.*")


def _compute_components(documents: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each row's doc_id, text_hash, n_shingles and ``first``, the lowest (doc_id, text_hash) in its component."""

    def build_components() -> DataFrame:
        profiles, distinct_sets = _profile_shingle_sets(documents, settings)
        roots = find_component_roots(
            _find_links(documents, profiles, distinct_sets, settings, spanning=True)
        )
        with_roots = distinct_sets.join(
            roots.toDF("set_id", "root"), "set_id", "left"
        ).selectExpr(
            "digest",
            "struct(representative AS doc_id, text_hash) AS own",
            "coalesce(root, set_id) AS root",
        )
        with_roots = materialize(with_roots)
        min_keys = (
            with_roots.groupBy("root")
            .agg(*named_columns(first="min(own)", sets="count(*)"))
            .filter("sets > 1")
        )
        component_lookup = lookup_join(
            with_roots, min_keys, "root", "left", spread_by="digest"
        )
        component_lookup = materialize(
            component_lookup.selectExpr("digest", "coalesce(first, own) AS first")
        )
        members = lookup_join(
            profiles.drop("probe"),
            component_lookup,
            "digest",
            "left",
            spread_by="set_id",
        )
        return members.selectExpr(
            *_IDENTITY,
            "n_shingles",
            "coalesce(first, struct(doc_id, text_hash)) AS first",
        )

    return materialize_steps(documents.sparkSession, build_components)


def _select_texts(documents: DataFrame) -> DataFrame:
    return documents.select(
        *named_columns(**_IDENTITY, text="CAST(text AS STRING)")
    ).filter("doc_id IS NOT NULL")


def _profile_shingle_sets(
    documents: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame]:
    """Return a summary of each row's shingle set, and the representative row of each distinct non-empty set."""

    def profile_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = list(iter_shingle_sets(batch["text"], settings.shingle_words))
        similarity = settings.similarity
        probes = [
            shingles[: probe_length(len(shingles), similarity)] for shingles in sets
        ]
        columns = {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "n_shingles": [len(shingles) for shingles in sets],
            "n_probed": [len(probe) for probe in probes],
        }
        return pa.record_batch(
            {
                **columns,
                "probe": build_list_array(np.concatenate(probes), columns["n_probed"]),
            }
        )

    schema = "doc_id long, text_hash long, digest binary, n_shingles long, n_probed long, probe array<long>"
    profiles = map_batches(_select_texts(documents), profile_batch, schema)
    profiles = materialize(
        profiles.withColumn("set_id", F.monotonically_increasing_id())
    )
    representative_agg = named_columns(
        first="min(struct(doc_id AS representative, text_hash, set_id))"
    )
    distinct_sets = (
        profiles.filter("n_shingles > 0").groupBy("digest").agg(*representative_agg)
    )
    return profiles, materialize(distinct_sets.select("digest", "first.*"))


def _get_representative_texts(
    documents: DataFrame, profiles: DataFrame, distinct_sets: DataFrame
) -> DataFrame:
    """Return the representative rows of ``distinct_sets`` with their set_id, spreading hot keys across tasks."""
    hot_keys = HotKeys.find(profiles, list(_IDENTITY))
    lookup = materialize(
        distinct_sets.selectExpr("representative AS doc_id", "text_hash", "set_id")
    )
    return hot_keys.spread(_select_texts(documents), _READER).join(
        hot_keys.replicate(lookup).hint("shuffle_hash"), hot_keys.shuffle_keys
    )


def _whole_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = list(iter_shingle_sets(batch["text"], shingle_words))
        shingles = build_list_array(
            np.concatenate(sets), [len(shingles) for shingles in sets]
        )
        return pa.record_batch({"set_id": batch["set_id"], "shingles": shingles})

    return materialize(
        map_batches(
            texts.dropDuplicates(list(_IDENTITY)),
            shingle_batch,
            "set_id long, shingles array<long>",
        )
    )


def _find_links(
    documents: DataFrame,
    profiles: DataFrame,
    distinct_sets: DataFrame,
    settings: JoinSettings,
    spanning: bool,
) -> DataFrame:
    """Return all links between set ids or, if ``spanning`` is set, only enough to give the same connected components."""
    candidates = distinct_sets.join(
        find_candidate_sets(profiles, settings.similarity), "set_id"
    )
    sets = _whole_sets(
        _get_representative_texts(documents, profiles, candidates),
        settings.shingle_words,
    )
    prefixes = materialize(select_rarest_shingles(sets, settings.similarity))
    members = sets.join(
        assign_initial_regions(prefixes, settings.similarity), "set_id"
    ).selectExpr(
        "CAST(pivot AS STRING) AS region",
        "set_id",
        "shingles",
        "set_id = pivot AS is_pivot",
        "CAST(NULL AS BIGINT) AS linked_to",
        "CAST('infinity' AS DOUBLE) AS parent_load",
    )
    capacity = settings.region_shingles
    # Any two sets must fit in one task, so cap each set's weight at half the capacity.
    weight_expr = f"least(greatest(size(shingles), {-(-capacity // settings.region_documents)}), {capacity // 2 or 1})"
    load_aggs = named_columns(
        load="sum(weight)",
        open_load="sum(if(linked_to IS NULL, weight, 0))",
        splits=f"sum(weight) < {_STALLED_SHARE} * max(parent_load) AND any(linked_to IS NULL)",
    )
    tiles, pivot_links = [], []
    for level in count():
        members = materialize(members.withColumn("weight", F.expr(weight_expr)))
        oversized = (
            members.groupBy("region").agg(*load_aggs).filter(f"load > {capacity}")
        )
        oversized = oversized.selectExpr(
            "*", f"NOT splits AND open_load > {capacity} AS is_loose"
        )
        oversized, metrics = materialize_with_metrics(
            oversized, splits="any(splits)", is_loose="any(is_loose)"
        )
        with_load = lookup_join(
            members, oversized, "region", "left", spread_by="set_id"
        )
        tiles.append(
            _tiles(with_load.filter("(splits OR is_loose) IS NOT TRUE"), capacity)
        )
        if metrics["is_loose"]:
            tiles.append(
                _tiles(
                    _regroup(with_load.filter("is_loose"), prefixes, settings), capacity
                )
            )
        pivot_links.append(
            members.filter("linked_to IS NOT NULL").selectExpr(
                "linked_to AS left", "set_id AS right"
            )
        )
        if not metrics["splits"]:
            return union_all(
                [
                    _join_tiles(union_all(tiles), settings.similarity, spanning),
                    *pivot_links,
                ]
            )
        members = _split_regions(with_load.filter("splits"), level, settings, spanning)


def _to_shingle_sets(shingles: pa.ChunkedArray) -> list[np.ndarray]:
    return [row.values.to_numpy() for row in shingles]


def _split_regions(
    members: DataFrame, level: int, settings: JoinSettings, spanning: bool
) -> DataFrame:
    """Return the next level's region members. Each region is processed in task-sized chunks that use the same pivots."""

    def split_chunk(chunk: pa.Table, candidates: pa.Table) -> pa.Table:
        if not chunk.num_rows:
            return chunk
        candidates = candidates.sort_by("position")
        pivots = candidates.take(
            voronoi.choose_pivots(_to_shingle_sets(candidates["pivot_shingles"]))
        )
        sets = _to_shingle_sets(chunk["shingles"])
        pivot_sets = _to_shingle_sets(pivots["pivot_shingles"])
        is_member, is_similar = voronoi.split(sets, pivot_sets, settings.similarity)
        rows, regions = np.nonzero(is_member)
        replicated = chunk.take(rows)
        pivot_ids = pivots["pivot_id"].to_numpy().take(regions, mode="clip")
        updated_columns = {
            "region": pa.array(
                [f"{chunk['region'][0]}/{region}" for region in regions],
                chunk["region"].type,
            ),
            "is_pivot": replicated["set_id"].to_numpy() == pivot_ids,
            "linked_to": pa.array(
                pivot_ids, mask=~(is_similar[rows, regions] & spanning)
            ),
        }
        return pa.table(
            {
                name: updated_columns.get(name, replicated[name])
                for name in chunk.column_names
            }
        )

    n_chunks = f"CAST(ceil(load / {settings.region_shingles}) AS INT)"
    sort_order = [F.desc("is_pivot"), F.expr(f"xxhash64({level}, shingles)")]
    candidates = top_per_group(
        members, ["region"], sort_order, voronoi.PIVOT_CANDIDATES
    ).selectExpr(
        "region AS pivot_region",
        f"explode(sequence(0, {n_chunks} - 1)) AS pivot_piece",
        "position",
        "set_id AS pivot_id",
        "shingles AS pivot_shingles",
    )
    chunk_expr = f"pmod(hash(set_id), {n_chunks}) AS piece"
    chunked = members.selectExpr(
        "region",
        chunk_expr,
        "set_id",
        "shingles",
        "is_pivot",
        "linked_to",
        "load AS parent_load",
    )
    cogrouped = chunked.groupBy("region", "piece").cogroup(
        materialize(candidates).groupBy("pivot_region", "pivot_piece")
    )
    return cogrouped.applyInArrow(split_chunk, chunked.schema).drop("piece")


def _regroup(
    members: DataFrame, prefixes: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Split each region with ``assign_neighbourhoods`` if that reduces the number of shingles shuffled to tiles."""
    capacity = settings.region_shingles
    open_cost = f"double(load) * ceil(2 * open_load / {capacity})"
    cost = f"if(load > {capacity}, {open_cost} + double(open_load) * ceil(2 * (load - open_load) / {capacity}), load)"
    load_aggs = named_columns(
        load="sum(weight)", open_load="sum(if(is_open, weight, 0))"
    )

    unsplit = materialize(
        members.selectExpr("region", "set_id", "weight", "linked_to IS NULL AS is_open")
    )
    neighbourhoods = assign_neighbourhoods(unsplit, prefixes, settings.similarity)
    assignments = unsplit.selectExpr("*", "region AS part").union(
        neighbourhoods.selectExpr(*unsplit.columns, "concat(region, '@', host) AS part")
    )
    assignments = materialize(assignments)
    part_loads = materialize(assignments.groupBy("region", "part").agg(*load_aggs))
    decisions = part_loads.groupBy("region").agg(
        *named_columns(stays_whole=f"sum(if(part = region, -1, 1) * {cost}) >= 0")
    )
    selected = lookup_join(part_loads, decisions, "region", spread_by="part").filter(
        "stays_whole = (part = region)"
    )
    selected = selected.selectExpr(
        "part", f"if(load > {capacity}, struct(load, open_load), NULL) AS loads"
    )
    part_lookup = materialize(
        lookup_join(
            assignments.select("region", "set_id", "part"),
            selected,
            "part",
            spread_by="set_id",
        )
    )
    regrouped = members.select("region", "set_id", "shingles", "linked_to").join(
        part_lookup, ["region", "set_id"]
    )
    return regrouped.selectExpr(
        "part AS region", "set_id", "shingles", "linked_to", "loads.*"
    )


def _tiles(members: DataFrame, capacity: int) -> DataFrame:
    """Assign members to tiles: one if the region fits in a task, otherwise one per pair of half-capacity blocks.

    Sets linked to the pivot go in separate blocks, which are paired only with blocks of open (unlinked) sets.
    """
    with_blocks = members.filter("load IS NULL OR open_load > 0").select(
        "*",
        *named_columns(
            open_blocks=f"coalesce(ceil(2 * open_load / {capacity}), 1)",
            linked_blocks=f"coalesce(ceil(2 * (load - open_load) / {capacity}), 0)",
            is_open="linked_to IS NULL OR load IS NULL",
            block="if(is_open, pmod(hash(set_id), open_blocks), open_blocks + pmod(hash(set_id), linked_blocks))",
            partners="sequence(0, open_blocks + if(is_open, linked_blocks, 0) - 1)",
        ),
    )
    replicated = with_blocks.selectExpr(
        "region", "block", "explode(partners) AS partner", "set_id", "shingles"
    )
    tile_keys = named_columns(
        low="least(block, partner)", high="greatest(block, partner)"
    )
    return replicated.select("region", *tile_keys, "set_id", "shingles")


def _join_tiles(tiles: DataFrame, similarity: Fraction, spanning: bool) -> DataFrame:
    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("set_id")
        ids = tile["set_id"].to_numpy()
        is_similar = voronoi.join_region(_to_shingle_sets(tile["shingles"]), similarity)
        left, right = (
            (voronoi.label_components(is_similar), np.arange(len(ids)))
            if spanning
            else np.nonzero(is_similar)
        )
        return pa.table(
            {"left": ids[left[left < right]], "right": ids[right[left < right]]}
        )

    return tiles.groupBy("region", "low", "high").applyInArrow(
        join_tile, "left long, right long"
    )
