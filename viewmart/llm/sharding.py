"""Assign rows to shards using a consistent-hashing lookup table (Eisenbud et al., "Maglev", NSDI 2016).

Each shard's name determines its preference permutation of the slots, and shards take turns claiming their next
preferred free slot. Slot counts of equally weighted shards differ by at most one, and adding or removing a shard
moves little more than that shard's share of the rows.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmart.functions.expressions import array_literal
from viewmart.llm.corpus import pack_into_struct

# Caps the broadcast size while still allowing 100 slots per shard for 10,000 shards.
MAX_SLOTS = 1 << 20


@dataclass(frozen=True)
class ShardTable:
    """A lookup table mapping each slot to one of the ``shards``. Its size does not depend on the data."""

    shards: tuple[str, ...]
    owners: tuple[int, ...]

    @classmethod
    def fill(
        cls, shards: Iterable[str] | Mapping[str, float], num_slots: int = 65537
    ) -> ShardTable:
        """Build the lookup table for the named shards. If weights are given, slots are allocated proportionally."""
        weights = (
            dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1.0)
        )
        if not weights or min(weights.values()) <= 0:
            raise ValueError("give at least one shard, and only positive weights")
        if not len(weights) <= num_slots <= MAX_SLOTS or not _is_prime(num_slots):
            raise ValueError(
                f"slots must be a prime between the number of shards and {MAX_SLOTS}"
            )
        names = sorted(weights)
        preferences = [_iter_preferred_slots(name, num_slots) for name in names]
        turn_heap = sorted(
            (1 / weights[name], shard_index, 1)
            for shard_index, name in enumerate(names)
        )
        owners = [None] * num_slots
        for _ in range(num_slots):
            _, shard_index, turn = turn_heap[0]
            owners[
                next(slot for slot in preferences[shard_index] if owners[slot] is None)
            ] = shard_index
            heapq.heapreplace(
                turn_heap,
                ((turn + 1) / weights[names[shard_index]], shard_index, turn + 1),
            )
        return cls(tuple(names), tuple(owners))

    def rows(self, spark: SparkSession) -> DataFrame:
        """Return the lookup table as a DataFrame with one (slot, shard) row per slot."""
        owners_sql = f"posexplode(split('{','.join(map(str, self.owners))}', ',')) AS (slot, owner)"
        slots = spark.sql(f"SELECT {owners_sql}")
        return slots.selectExpr(
            "slot", f"{array_literal(self.shards)}[CAST(owner AS INT)] AS shard"
        )


def assign_shards(df: DataFrame, key: str, shard_table: ShardTable) -> DataFrame:
    """Add each row's ``slot`` and ``shard``, without a shuffle. Input columns of those names are replaced.

    ``key`` is an SQL expression that is cast to a string before hashing, so all integer types shard identically.
    Rows with equal keys share a shard, as do all rows with a null key. Empty input returns empty output.
    """
    with_slot = pack_into_struct(
        df,
        slot=f"CAST(pmod(xxhash64(CAST({key} AS STRING)), {len(shard_table.owners)}) AS INT)",
    )
    with_shard = with_slot.join(F.broadcast(shard_table.rows(df.sparkSession)), "slot")
    passthrough_columns = (
        F.col("row")[name].alias(name) for name in df.drop("slot", "shard").columns
    )
    return with_shard.select(*passthrough_columns, "slot", "shard")


def write_shards(df: DataFrame, key: str, shard_table: ShardTable, folder: str) -> None:
    """Write each shard's rows to ``<folder>/shard=<name>``. A large shard is split over several tasks and files."""
    assign_shards(df, key, shard_table).hint("rebalance", "shard").write.parquet(
        folder, partitionBy="shard"
    )


def find_moved_keys(
    df: DataFrame, key: str, old_table: ShardTable, new_table: ShardTable
) -> DataFrame:
    """Return the key, old_shard and new_shard of each row whose shard differs between the two lookup tables."""
    old_assignments = assign_shards(
        df.selectExpr(f"{key} AS key"), "key", old_table
    ).withColumnRenamed("shard", "old_shard")
    assignments = assign_shards(old_assignments, "key", new_table).selectExpr(
        "key", "old_shard", "shard AS new_shard"
    )
    return assignments.filter("old_shard != new_shard")


def _iter_preferred_slots(name: str, num_slots: int) -> Iterator[int]:
    """Iterate over a shard's slots in preference order. Any stride visits every slot once because ``num_slots`` is prime."""
    offset, stride = (xxhash.xxh64_intdigest(name.encode(), seed) for seed in (0, 1))
    return (
        (offset + step * (stride % (num_slots - 1) + 1)) % num_slots
        for step in range(num_slots)
    )


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )
