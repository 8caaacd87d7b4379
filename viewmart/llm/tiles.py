"""Block nested-loop join that cogroups queries and their candidate rows into tiles of bounded size."""

from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from viewmart.functions.expressions import named_columns
from viewmart.llm.workers import prepare_workers
from viewmart.operators.skew import lookup_join
from viewmart.sources.scratch import materialize


class JoinSide(NamedTuple):
    """One side of a tiled join, hash-partitioned by ``key`` into partitions of about ``size`` rows."""

    rows: DataFrame
    key: str
    size: int


def map_tiles(
    asking: JoinSide,
    asked: JoinSide,
    pool: str | None,
    function: Callable[[pa.Table, pa.Table], list],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``function``, which returns the columns of ``schema``, to every pair of partitions from the two sides.

    If ``pool`` names a column, it is used as an equi-join key. The function never receives an empty partition.
    """

    def process_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        return (
            pa.table(list(function(left, right)), schema=schema)
            if left and right
            else schema.empty_table()
        )

    sides = asking, asked
    if pool is None:
        left_parts, right_parts = (
            f"{side.rows.count() // side.size + 1}L" for side in sides
        )
        left_df, right_df = (
            side.rows.select("*", *named_columns(across=left_parts, down=right_parts))
            for side in sides
        )
    else:
        left_parts, right_parts = (
            side.rows.groupBy(pool).agg(
                *named_columns(parts=f"ceil(count(*) / {side.size})")
            )
            for side in sides
        )
        partition_counts_df = materialize(
            left_parts.join(right_parts, pool).toDF(pool, "across", "down")
        )
        left_df, right_df = (
            lookup_join(side.rows, partition_counts_df, pool, spread_by=side.key)
            for side in sides
        )
    left_tiles = f"transform(sequence(0, down - 1), part -> array({pool or 0}, pmod(hash({asking.key}), across), part))"
    right_tiles = f"transform(sequence(0, across - 1), part -> array({pool or 0}, part, pmod(hash({asked.key}), down)))"
    # Re-alias the columns to avoid ambiguous references when both sides derive from the same table.
    left_df = left_df.selectExpr(
        *(f"{name} AS {name}" for name in asking.rows.columns),
        f"explode({left_tiles}) AS own_tile",
    )
    right_df = right_df.selectExpr(
        *asked.rows.columns, f"explode({right_tiles}) AS tile"
    )
    prepare_workers(left_df.sparkSession)
    return (
        left_df.groupBy("own_tile")
        .cogroup(right_df.groupBy("tile"))
        .applyInArrow(process_tile, from_arrow_schema(schema))
    )
