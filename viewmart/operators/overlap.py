"""Exact nearest neighbours by Jaccard similarity, computed as a blocked sparse matrix product.

Items are hash-partitioned into blocks. A tile pairs a block with itself or a later block (its band), and receives
every member with items in both. Overlaps are counted within the task, in both directions, and only each item's top
neighbours are emitted. For the shuffle, items are dictionary-encoded as slots (indexes within their block), and many
members are packed into one compressed payload.
The number of blocks depends on the workload and the item count, never on the cluster size. An item is replicated once
per block in which its member has items, so at any table size a member shuffles at most one slot per pair of its items.
"""

import math
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmart.functions.expressions import named_columns
from viewmart.operators import overlap_parcels, overlap_tile
from viewmart.operators.ordering import top_per_group
from viewmart.operators.skew import (
    lookup_join,
    repartition_by_row_count,
    get_shuffle_partitions,
)
from viewmart.sources.scratch import materialize, materialize_with_metrics

# Ship the tile code with each task, so that executors need only numpy and Arrow.
cloudpickle.register_pickle_by_value(overlap_parcels)
cloudpickle.register_pickle_by_value(overlap_tile)

_ENTRIES_PER_TASK = 8_000_000
_TILES_OF_STEPS_PER_TASK = 64
_TILES_PER_PARTITION = 4
# Approximate memory overhead of a member's row in a tile, measured in entries.
_ROW_OVERHEAD = 3
# Each block increases replication, so beyond this count, blocks are added only to keep a tile within task memory.
_AMPLE_BLOCKS = 12


class _TileLayout(NamedTuple):
    """Tiles are split into ``shards`` by member. Items with more than ``hit_size`` members go to additional blocks."""

    entries: int
    blocks: int
    shards: int
    hit_size: int

    def shards_of(self, block: str) -> str:
        """Return SQL for the shard count of a block's tiles, which doubles with each additional set of blocks."""
        return f"shiftleft({self.shards}, CAST({block} div {self.blocks} AS INT))"


def find_most_similar_items(
    memberships: DataFrame,
    k: int,
    min_shared: int,
    steps_per_tile: int = 2_000_000,
    members_per_shard: int = 100_000,
    items_per_band: int = 2_000_000,
) -> DataFrame:
    """Find each item's ``k`` nearest neighbours from bigint ``member`` and ``item`` rows, breaking ties by lowest id.

    Returns item, position, other, shared and similarity for pairs with at least ``min_shared`` common members.
    Hot items, whose member count exceeds both ``members_per_shard`` and the average entries per block, go to
    dedicated blocks. Tiles that pair two such blocks get more shards, whose partial counts are summed afterwards.
    """

    def count_shard_overlaps(payloads: pa.Table) -> pa.Table:
        bidirectional = payloads["block"][0] != payloads["band"][0]
        return overlap_tile.count_tile_overlaps(
            overlap_parcels.unpack_shard(payloads), k, min_shared, bidirectional
        )

    entries = materialize(memberships.select("member", "item").distinct())
    item_sizes = (
        entries.groupBy("item")
        .agg(*named_columns(size="count(*)"))
        .filter(f"size >= {min_shared} AND item IS NOT NULL")
    )
    item_sizes, metrics = materialize_with_metrics(item_sizes, items="count(*)")
    layout = _plan_layout(
        entries, metrics["items"], steps_per_tile, members_per_shard, items_per_band
    )
    item_slots = materialize(_assign_slots(item_sizes, layout))
    payloads = _tiles(entries, item_slots, layout).mapInArrow(
        overlap_parcels.pack, overlap_parcels.SCHEMA
    )
    partial_counts = (
        _partition_round_robin(
            payloads.unionByName(
                _build_slot_lookups(item_slots, layout), allowMissingColumns=True
            ),
            layout,
        )
        .groupBy("turn", "block", "band")
        .applyInArrow(count_shard_overlaps, overlap_tile.SCHEMA)
    )
    pairs = (
        repartition_by_row_count(
            partial_counts, ["item"], metrics["items"] * layout.blocks * k
        )
        .groupBy("item", "other", "size_sum")
        .agg(*named_columns(shared="sum(shared)"))
        .filter(f"shared >= {min_shared} AND item != other")
        .selectExpr("*", "shared / (size_sum - shared) AS similarity")
    )
    top_pairs = top_per_group(pairs, ["item"], [F.desc("similarity"), "other"], k)
    return top_pairs.select("item", "position", "other", "shared", "similarity")


def _plan_layout(
    entries: DataFrame,
    items: int,
    steps_per_tile: int,
    min_hot_item_size: int,
    items_per_band: int,
) -> _TileLayout:
    """Choose a small number of blocks whose tiles each fit in a task.

    Tiles are sharded only once they are down to ``steps_per_tile`` steps (pair enumerations) or distinct item pairs.
    Costs are estimated by bucketing members on the log2 of their item count. The member with the most items is
    excluded from the step count, because tiles handle such members without enumerating their pairs.
    """
    by_length = (
        entries.groupBy("member")
        .agg(*named_columns(length="count(*)"))
        .groupBy(F.floor(F.log2("length")))
    )
    agg_exprs = named_columns(
        members="count(*)",
        length="avg(length)",
        steps="sum(pow(length, 2))",
        most="max(pow(length, 2))",
    )
    buckets = by_length.agg(*agg_exprs).collect()
    total_entries = round(sum(row.members * row.length for row in buckets))
    steps = sum(row.steps for row in buckets) - max(
        (row.most for row in buckets), default=0
    )

    def estimate_tile_entries(num_blocks: int) -> float:
        shuffled_entries = 0.0
        for row in buckets:
            blocks_per_member = num_blocks * (1 - (1 - 1 / num_blocks) ** row.length)
            shuffled_entries += (
                row.members
                * blocks_per_member
                * (row.length + _ROW_OVERHEAD * blocks_per_member / 2)
            )
        return shuffled_entries / math.comb(num_blocks + 1, 2)

    max_useful_blocks = math.isqrt(int(min(steps, items**2) // steps_per_tile)) + 1
    num_blocks = max(min(max_useful_blocks, _AMPLE_BLOCKS), items // items_per_band + 1)
    while (
        num_blocks < max_useful_blocks
        and estimate_tile_entries(num_blocks) > _ENTRIES_PER_TASK
    ):
        num_blocks += 1
    tile_steps = steps / math.comb(num_blocks + 1, 2)
    load = max(
        estimate_tile_entries(num_blocks) / _ENTRIES_PER_TASK,
        tile_steps / steps_per_tile / _TILES_OF_STEPS_PER_TASK,
    )
    return _TileLayout(
        total_entries,
        num_blocks,
        1 if num_blocks < max_useful_blocks else int(load) + 1,
        max(min_hot_item_size, total_entries // num_blocks),
    )


def _assign_slots(item_sizes: DataFrame, layout: _TileLayout) -> DataFrame:
    """Assign each item a block and a slot. The most frequent items get the lowest slots, which compress best."""
    size_tier = f"ceil(log2(ceil(size / {layout.hit_size})))"
    block_expr = f"CAST({size_tier} * {layout.blocks} + pmod(xxhash64(item), {layout.blocks}) AS INT) AS block"
    slot_expr = (
        "row_number() OVER (PARTITION BY block ORDER BY size DESC, item) - 1 AS slot"
    )
    return item_sizes.selectExpr("*", block_expr).selectExpr("*", slot_expr)


def _tiles(entries: DataFrame, places: DataFrame, layout: _TileLayout) -> DataFrame:
    """Return one row per member and tile in which the member has an item pair, with the slots for both sides."""
    encoded = lookup_join(
        entries, places.drop("size"), "item", spread_by="member"
    ).filter("member IS NOT NULL")
    member_blocks = (
        repartition_by_row_count(encoded, ["member"], layout.entries)
        .groupBy("member", "block")
        .agg(*named_columns(slots="collect_list(slot)"))
        .groupBy("member")
        .agg(*named_columns(parts="collect_list(struct(block, slots))"))
    )
    block_pairs = member_blocks.selectExpr("*", "explode(parts) AS near").selectExpr(
        "member", "near", "explode(parts) AS far"
    )
    return block_pairs.filter(
        "near.block < far.block OR near.block = far.block AND size(near.slots) > 1"
    ).selectExpr(
        "near.block AS block",
        "far.block AS band",
        f"CAST(pmod(xxhash64(member), {layout.shards_of('near.block')}) AS INT) AS shard",
        "near.slots AS near_items",
        "far.slots AS far_items",
    )


def _build_slot_lookups(places: DataFrame, layout: _TileLayout) -> DataFrame:
    """Build the slot-to-(item, size) lookup arrays for the block and the band of every tile shard."""
    lookup_expr = "transform(sort_array(collect_list(struct(slot, struct(item, size) AS entry))), place -> place.entry)"
    lookups = places.groupBy(*named_columns(own="block")).agg(
        *named_columns(items=lookup_expr)
    )
    return lookups.crossJoin(
        F.broadcast(lookups.selectExpr("own AS partner"))
    ).selectExpr(
        "least(own, partner) AS block",
        "greatest(own, partner) AS band",
        f"explode(sequence(0, {layout.shards_of('least(own, partner)')} - 1)) AS shard",
        "if(own <= partner, items, NULL) AS near_catalogue",
        "if(own >= partner, items, NULL) AS far_catalogue",
    )


def _partition_round_robin(payloads: DataFrame, layout: _TileLayout) -> DataFrame:
    """Partition tile shards round-robin by ``turn``. Tiles are too few and too large to balance by hashing."""
    shard_count_expr = layout.shards_of("block")
    shard_id_expr = f"CAST(pmod((band * (band + 1L) div 2 + block) * {shard_count_expr} + shard, {2**31}) AS INT) AS turn"
    min_partitions = (
        math.comb(layout.blocks + 1, 2) * layout.shards // _TILES_PER_PARTITION
    )
    numbered = payloads.selectExpr(
        "*", shard_id_expr, f"{shard_count_expr} = 1 AS is_whole"
    )
    return numbered.repartitionById(
        max(get_shuffle_partitions(payloads), min_partitions), "turn"
    )
