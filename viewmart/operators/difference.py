"""Row-level diff of two tables, computed by descending a hash tree over key ranges.

A range's digest is the sum of its rows' 128-bit hashes, so it is independent of row order and partitioning. Each level
compares the two tables' digests during the scan, and only for subranges of the ranges that differed on the previous
level. Only rows in differing leaf ranges are shuffled and compared column by column.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmart.functions.expressions import named_columns, concat_matching_names
from viewmart.sources.scratch import materialize_with_metrics

_FAN_OUT_BITS = 12


@dataclass(frozen=True)
class Comparison:
    """Diff result: the ``differences``, each table's row count, and the total number of rows compared by value."""

    differences: DataFrame
    left_rows: int
    right_rows: int
    compared_rows: int


def compare_tables(
    left: DataFrame,
    right: DataFrame,
    key: str,
    *,
    leaf_rows: int = 256,
    max_ranges: int = 1 << 20,
) -> Comparison:
    """Compare two tables with the same columns on an integer ``key``, using null-safe equality.

    The diff has one row per differing ``row_id``. Its ``difference`` is left_only, right_only or changed, with
    ``changed_columns`` in alphabetical order and each side's values in ``left_row`` and ``right_row``.
    For duplicate keys, identical rows are matched one to one; each side's smallest unmatched row is reported, and
    ``unmatched_rows`` counts all unmatched rows.

    Differing ranges are broadcast. The descent stops at a level with more than ``max_ranges``; the diff is unaffected.
    """
    columns = left.columns
    combined = left.selectExpr("*", "1L AS _side").unionByName(
        right.selectExpr(*columns, "-1L AS _side")
    )
    key_sql = f"coalesce(bigint({key}), 0)"
    stats_exprs = (
        "count_if(_side = 1)",
        "count_if(_side = -1)",
        f"coalesce(min({key_sql}), 0)",
        f"coalesce(max({key_sql}), 0)",
    )
    left_count, right_count, min_key, max_key = combined.selectExpr(
        *stats_exprs
    ).first()

    candidates = combined
    level_stats = {
        "rows": left_count + right_count,
        "fullest": left_count + right_count,
        "widest": max_key - min_key,
    }
    while (
        level_stats["rows"]
        and level_stats["widest"]
        and level_stats["fullest"] > leaf_rows
    ):
        fan_out_bits = min(
            (4 * level_stats["fullest"] // leaf_rows).bit_length(), _FAN_OUT_BITS
        )
        range_id = F.expr(
            f"shiftright({key_sql}, {max(int(level_stats['widest']).bit_length() - fan_out_bits, 0)})"
        )
        differing_ranges, metrics = materialize_with_metrics(
            _find_differing_ranges(
                candidates.withColumn("_range", range_id), columns, key_sql
            ),
            ranges="count(*)",
            rows="coalesce(sum(rows), 0)",
            fullest="max(rows)",
            widest="max(CAST(highest AS DECIMAL(20)) - lowest)",
            lowest="min(lowest)",
            highest="max(highest)",
        )
        if metrics["ranges"] > max_ranges:
            break
        # Filter on the raw key so that predicate pushdown can skip files outside the bounds.
        pruned = combined.filter(
            F.col(key).between(metrics["lowest"], metrics["highest"]) | F.isnull(key)
        )
        candidates = pruned.join(
            F.broadcast(differing_ranges.select("_range")),
            range_id == F.col("_range"),
            "semi",
        )
        level_stats = metrics
    return Comparison(
        _differences(candidates, columns, key),
        left_count,
        right_count,
        level_stats["rows"],
    )


def _find_differing_ranges(
    df: DataFrame, columns: list[str], key_sql: str
) -> DataFrame:
    # xxhash64 skips nulls, so null flags are needed to detect a value that moved into a previously null column.
    hash_args = ", ".join(f"isnull({name}), {name}" for name in columns)
    hashes = named_columns(
        one=f"xxhash64(1, {hash_args})", other=f"xxhash64(2, {hash_args})"
    )
    hashed = df.select("_range", "_side", *named_columns(place=key_sql), *hashes)
    hash_halves = (
        f"shiftright(shiftleft({hash_col}, {shift}), 32)"
        for hash_col in ("one", "other")
        for shift in (0, 32)
    )
    mismatch_sql = " OR ".join(
        f"sum(_side * {term}) != 0" for term in ("1", *hash_halves)
    )
    aggregates = named_columns(
        differs=f"({mismatch_sql})",
        rows="count(*)",
        lowest="min(place)",
        highest="max(place)",
    )
    return hashed.groupBy("_range").agg(*aggregates).filter("differs")


def _differences(df: DataFrame, columns: list[str], key: str) -> DataFrame:
    unmatched = (
        df.groupBy(*columns)
        .agg(*named_columns(_surplus="sum(_side)"))
        .filter("_surplus != 0")
    )
    build_min_row_sql = (
        f"min(struct({', '.join(columns)})) FILTER (WHERE _surplus {{}} 0)".format
    )
    aggregates = named_columns(
        left_row=build_min_row_sql(">"),
        right_row=build_min_row_sql("<"),
        unmatched_rows="sum(abs(_surplus))",
    )
    changed_columns_sql = concat_matching_names(
        {name: f"NOT left_row.{name} <=> right_row.{name}" for name in columns}
    )
    diff_columns = named_columns(
        difference="if(right_row IS NULL, 'left_only', if(left_row IS NULL, 'right_only', 'changed'))",
        changed_columns=f"if(difference = 'changed', {changed_columns_sql}, '')",
    )
    by_key = unmatched.groupBy(*named_columns(row_id=key)).agg(*aggregates)
    return by_key.select(
        "row_id", *diff_columns, "left_row", "right_row", "unmatched_rows"
    )
