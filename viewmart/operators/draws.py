"""Deterministic shuffling and weighted sampling with replacement.

Random values are derived by hashing the seed and a key, and weights are summed as integers, so results
are unaffected by partitioning and task retries.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType

from viewmart.functions.expressions import literal, named_columns, uniform
from viewmart.operators.combine import run_concurrently
from viewmart.operators.ordering import number_rows, running_totals
from viewmart.operators.ranges import explode_range
from viewmart.operators.skew import lookup_join, get_shuffle_partitions
from viewmart.sources.scratch import materialize

_CELLS_PER_PARTITION = 32
_BUCKETS_PER_DRAW = 16


def seeded_shuffle(
    rows: DataFrame, key: str, seed: int, output_col: str = "shuffle_pos"
) -> DataFrame:
    """Add each row's 1-based position in a random order that depends only on the seed and the unique ``key``."""
    return number_rows(rows, [F.expr(uniform(seed, "'shuffle'", key)), key], output_col)


def sample_combinations(
    tables: Mapping[str, DataFrame], n: int, seed: int
) -> DataFrame:
    """Draw ``n`` samples, each picking one row from every table independently and in proportion to its ``weight``.

    ``tables`` maps each table's unique key column to its DataFrame. The result has ``draw_id`` and the tables' other
    columns, and is empty if any table has no positive weight.

    A table's cumulative weights divide [0, 1) into intervals. Binning that range into equal-width cells turns the
    point-in-interval lookup into an equi-join that distributes the draws evenly, however skewed the weights are.
    """
    first_table = next(iter(tables.values()))
    spark = first_table.sparkSession
    indexes = run_concurrently(
        spark,
        [partial(_index_intervals_by_cell, rows, key) for key, rows in tables.items()],
    )
    draws = spark.range(
        1, n + 1, numPartitions=get_shuffle_partitions(first_table)
    ).toDF("draw_id")
    for key, (intervals, num_cells) in zip(tables, indexes):
        draws = (
            draws.selectExpr("*", f"{uniform(seed, literal(key), 'draw_id')} AS _point")
            .selectExpr("*", f"floor(_point * {num_cells}) AS _cell")
            .join(intervals, "_cell")
            .filter("_point >= _lower AND _point < _upper")
            .drop("_point", "_cell", "_lower", "_upper")
        )
    return draws


def weighted_sample(
    rows: DataFrame, key: str, weight_col: str, n: int, seed: int
) -> DataFrame:
    """Sample ``n`` rows with replacement from a table of any size, in proportion to ``weight_col``.

    The table is scanned twice but never sorted. Each draw first picks a hash bucket in proportion to its total
    weight. Each row in the bucket then gets an exponential variate with its weight as the rate, and the row with
    the smallest value is selected, which happens with probability proportional to its weight.
    """
    bucket_sql = f"pmod(xxhash64({key}), {_BUCKETS_PER_DRAW * max(n, 1)}) AS _bucket"
    candidates = rows.filter(f"{weight_col} > 0").selectExpr("*", bucket_sql)
    bucket_weights = candidates.groupBy("_bucket").agg(
        *named_columns(weight=f"sum({_build_integer_weight_sql(rows, weight_col)})")
    )
    sampled_buckets = materialize(
        sample_combinations({"_bucket": bucket_weights}, n, seed)
    )
    exponential_sql = f"-log1p(-{uniform(seed, 'draw_id', key)}) / {weight_col}"
    sampled_row_sql = (
        f"min_by(struct({', '.join(rows.columns)}), ({exponential_sql}, {key}))"
    )
    draw_candidates = lookup_join(candidates, sampled_buckets, "_bucket", spread_by=key)
    return (
        draw_candidates.groupBy("draw_id")
        .agg(*named_columns(winner=sampled_row_sql))
        .select("draw_id", "winner.*")
    )


def _build_integer_weight_sql(rows: DataFrame, weight_col: str) -> str:
    """Return SQL that converts a positive weight to an integer, so that sums do not depend on row order.

    Fractional weights are scaled by the maximum and rounded up, so that any magnitude works and none becomes zero.
    """
    data_type = rows.schema[weight_col].dataType
    if (
        isinstance(data_type, IntegralType)
        or isinstance(data_type, DecimalType)
        and data_type.scale == 0
    ):
        return weight_col
    (max_weight,) = (
        rows.filter(f"{weight_col} > 0")
        .selectExpr(f"coalesce(double(max({weight_col})), 1D)")
        .collect()[0]
    )
    return f"CAST(greatest(ceil({weight_col} / {literal(max_weight)} * 1e18), 1) AS DECIMAL(25))"


def _index_intervals_by_cell(rows: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Return each row's interval, exploded to one row per overlapping cell, and the number of cells."""
    weighted = rows.filter("weight > 0").withColumn(
        "weight", F.expr(_build_integer_weight_sql(rows, "weight"))
    )
    cumulative = running_totals(weighted, [key], {"_through": "weight"})
    total_weight, row_count = cumulative.selectExpr(
        "CAST(coalesce(max(_through), 1) AS DOUBLE)", "count(*)"
    ).first()
    num_cells = max(row_count, _CELLS_PER_PARTITION * get_shuffle_partitions(rows))
    bounds = named_columns(
        _lower=f"CAST(_through - weight AS DOUBLE) / {literal(total_weight)}",
        _upper=f"CAST(_through AS DOUBLE) / {literal(total_weight)}",
    )
    intervals = cumulative.select("*", *bounds).drop("weight", "_through")
    return (
        explode_range(
            intervals,
            f"floor(_lower * {num_cells})",
            f"floor(_upper * {num_cells})",
            "_cell",
            row_key=key,
        ),
        num_cells,
    )
