"""Greedy maximum coverage: repeatedly pick the item that adds the most uncovered members.

An item's members are stored as bitmaps of 64 consecutive ids, one per row, and are never collected to the driver.
Each pass computes every item's marginal gain and the overlap counts among the top candidates. Items are picked from
those counts alone for as long as they beat the best non-candidate, whose gain can only have decreased. Covered members
are then cleared from all bitmaps, so the table shrinks with each pass. The result matches sequential greedy exactly.
"""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmart.functions.expressions import named_columns
from viewmart.operators.skew import lookup_join
from viewmart.sources.scratch import materialize


def greedy_max_coverage(memberships: DataFrame, k: int, leaders: int = 16) -> DataFrame:
    """Pick up to ``k`` items with positive gain from bigint (``member``, ``item``) rows, breaking ties by lowest id.

    Returns item, 1-based position, ``new_members``, cumulative ``reached_members`` and the item's total ``members``.
    ``leaders`` is the number of candidates per pass; each pass collects at most ``2 ** leaders`` counts.
    """
    by_word = memberships.groupBy("item", *named_columns(word="shiftright(member, 6)"))
    uncovered = bitmaps = materialize(
        by_word.agg(*named_columns(bits="bit_or(shiftleft(1L, int(member & 63)))"))
    )
    gains: dict[int, int] = {}
    while new_picks := dict(
        islice(_iter_confirmed_picks(uncovered, leaders), k - len(gains))
    ):
        gains |= new_picks
        if len(gains) < k:
            uncovered = materialize(_remove_covered_members(uncovered, list(new_picks)))

    items, new_members = np.array(list(gains.items()), np.int64).reshape(-1, 2).T.copy()
    positions = np.arange(1, len(items) + 1, dtype=np.int32)
    picks = pa.table(
        {
            "item": items,
            "position": positions,
            "new_members": new_members,
            "reached_members": new_members.cumsum(),
        }
    )
    member_counts = _count_members(bitmaps.filter(F.col("item").isin(list(gains))))
    return memberships.sparkSession.createDataFrame(picks).join(member_counts, "item")


def _count_members(bitmaps: DataFrame) -> DataFrame:
    return bitmaps.groupBy("item").agg(*named_columns(members="sum(bit_count(bits))"))


def _iter_confirmed_picks(
    bitmaps: DataFrame, leaders: int
) -> Iterator[tuple[int, int]]:
    """Yield the (item, gain) picks that a single pass can confirm: at least one if any member is uncovered."""
    ranked = (
        _count_members(bitmaps).orderBy(F.desc("members"), "item").take(leaders + 1)
    )
    if not ranked:
        return
    items = sorted(row.item for row in ranked[:leaders])
    threshold = (
        (ranked[-1].members, -ranked[-1].item)
        if len(ranked) > leaders
        else (0, math.inf)
    )
    membership_matrix, member_counts = _overlap_counts(bitmaps, items)
    while True:
        gains = member_counts @ membership_matrix
        best_index = int(gains.argmax())
        if (gains[best_index], -items[best_index]) < threshold:
            return
        yield items[best_index], int(gains[best_index])
        member_counts = member_counts * (1 - membership_matrix[:, best_index])


def _overlap_counts(
    bitmaps: DataFrame, items: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 0/1 matrix with one row per observed combination of items, and each combination's member count."""
    item_bits_sql = ", ".join(f"bit_or(if(item = {item}, bits, 0))" for item in items)
    words = (
        bitmaps.filter(F.col("item").isin(items))
        .groupBy("word")
        .agg(*named_columns(held=f"array({item_bits_sql})"))
    )
    bitmask_sql = " + ".join(
        f"shiftleft(bit_get(held[{index}], bit), {index})"
        for index in range(len(items))
    )
    member_masks = words.selectExpr(
        "held", "explode(sequence(0, 63)) AS bit"
    ).selectExpr(f"{bitmask_sql} AS combination")
    counts = (
        member_masks.filter("combination > 0").groupBy("combination").count().toArrow()
    )
    return (
        counts["combination"].to_numpy()[:, None] >> np.arange(len(items)) & 1,
        counts["count"].to_numpy(),
    )


def _remove_covered_members(bitmaps: DataFrame, items: list[int]) -> DataFrame:
    covered = (
        bitmaps.filter(F.col("item").isin(items))
        .groupBy("word")
        .agg(*named_columns(reached="bit_or(bits)"))
    )
    joined = lookup_join(
        bitmaps, materialize(covered), "word", "left", spread_by="item"
    )
    return joined.selectExpr(
        "item", "word", "bits & ~coalesce(reached, 0) AS bits"
    ).filter("bits != 0")
