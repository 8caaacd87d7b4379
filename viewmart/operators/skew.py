"""Skew-aware joins and per-group operations.

Hot keys are detected from a sample, which affects only partitioning and never changes a result.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import lru_cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from viewmart.functions.expressions import named_columns, is_in
from viewmart.operators.combine import run_concurrently
from viewmart.sources.scratch import cached, materialize, materialize_with_metrics

_SALT_COLUMN = "_salt"
_SAMPLED_ROWS_PER_PARTITION = 500
_NEGLIGIBLE_BYTES = 1 << 20
_STATS_CACHE_SIZE = 64
_ROWS_PER_TASK = 2_000_000
_BYTES_PER_POPULAR_KEY = 64
_SAMPLED_ROWS_PER_POPULAR_KEY = 20
# Broadcasting frequent keys is worth a second scan when at least this fraction of the rows avoids a shuffle.
_WORTHWHILE_SHARE = 0.25


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_row_count(
    rows: DataFrame,
    keys: Sequence[str],
    row_count: int,
    rows_per_task: int = _ROWS_PER_TASK,
) -> DataFrame:
    """Repartition by ``keys``, exceeding the session's partition count if the estimated ``row_count`` requires it."""
    if row_count <= rows_per_task:
        return rows.repartition(*keys)
    return rows.repartition(
        max(get_shuffle_partitions(rows), math.ceil(row_count / rows_per_task)), *keys
    )


@dataclass(frozen=True)
class _ScanCacheKey:
    """Cache key that lets DataFrames with the same plan, estimated size and schema share statistics."""

    identity: tuple
    rows: DataFrame = field(compare=False)

    @classmethod
    def of(cls, rows: DataFrame) -> _ScanCacheKey:
        return cls(
            (
                rows.semanticHash(),
                _estimate_size_bytes(rows),
                rows.schema.simpleString(),
            ),
            rows,
        )


def clear_stats_cache() -> None:
    """Clear the cached text sizes and hot keys. Stale statistics can hurt performance but never change a result."""
    _measure_text_bytes.cache_clear()
    _detect_hot_keys.cache_clear()


def can_broadcast(table: DataFrame) -> bool:
    """Whether the table's size is within the session's ``spark.sql.autoBroadcastJoinThreshold``.

    Spark estimates from file sizes, in which repeated text takes next to nothing. So text is measured decoded.
    """
    threshold = _get_broadcast_threshold(table)
    return _estimate_size_bytes(table) <= threshold and (
        not _text_size_exprs(table)
        or _measure_text_bytes(_ScanCacheKey.of(table)) <= threshold
    )


def _text_size_exprs(table: DataFrame) -> list[str]:
    """Return a SQL expression for the byte size of each variable-length field."""

    def iter_size_exprs(path: str, data_type: DataType) -> Iterator[str]:
        if isinstance(data_type, StructType):
            for struct_field in data_type:
                yield from iter_size_exprs(
                    f"{path}.`{struct_field.name}`".lstrip("."), struct_field.dataType
                )
        elif isinstance(data_type, StringType | BinaryType | ArrayType | MapType):
            yield f"coalesce(octet_length(CAST({path} AS STRING)), 0L)"

    return list(iter_size_exprs("", table.schema))


@lru_cache(_STATS_CACHE_SIZE)
def _measure_text_bytes(scan: _ScanCacheKey) -> int:
    """Sum the decoded text sizes. Only tables whose files fit in a broadcast are measured, so one task is enough."""
    total_expr = f"coalesce(sum({' + '.join(_text_size_exprs(scan.rows))}), 0)"
    return scan.rows.coalesce(1).selectExpr(total_expr).collect()[0][0]


def _is_too_small_to_salt(rows: DataFrame) -> bool:
    """Return whether the input is so small that salting would cost more than it could save."""
    return _estimate_size_bytes(rows) <= min(
        _NEGLIGIBLE_BYTES, _get_broadcast_threshold(rows)
    )


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return rows.sparkSession._jconf.autoBroadcastJoinThreshold()


@dataclass(frozen=True)
class SkewProbe:
    """A DataFrame to sample for hot keys, with optional hints that avoid extra scans.

    ``count`` is the row count, if known. One sample is reused for hot key detection on any of the ``keys`` columns.
    """

    rows: DataFrame
    count: int | None = None
    keys: Sequence[str] = ()

    @classmethod
    def of(cls, rows: DataFrame | SkewProbe) -> SkewProbe:
        return rows if isinstance(rows, cls) else cls(rows)


@dataclass(frozen=True)
class HotKeys:
    """The values of ``columns`` that would overload a task. The object is falsy when there are none.

    ``condition`` is a SQL predicate matching those values, and ``pieces`` is SQL for a key's number of salt buckets.
    ``total`` is the row count of the probed input, or 0 if it was small enough to skip detection.
    """

    columns: Sequence[str]
    condition: str = "false"
    pieces: str = "1"
    total: int = 0

    @classmethod
    def find(cls, rows: DataFrame | SkewProbe, columns: Sequence[str]) -> HotKeys:
        """Detect keys that fill at least half a shuffle partition, of which there are at most two per partition.

        Each is split into salt buckets of at most an eighth of a partition. The partition size used for these
        thresholds is capped at ``_ROWS_PER_TASK``.
        """
        return cls.find_each(rows, [columns])[0]

    @classmethod
    def find_each(
        cls, rows: DataFrame | SkewProbe, keys: Sequence[Sequence[str]]
    ) -> list[HotKeys]:
        """Detect the hot values of several keys from a single sample."""
        probe = SkewProbe.of(rows)
        if not keys or _is_too_small_to_salt(probe.rows):
            return [cls(columns) for columns in keys]
        all_keys = tuple(
            dict.fromkeys([*((name,) for name in probe.keys), *map(tuple, keys)])
        )
        hot_keys = _detect_hot_keys(
            _ScanCacheKey.of(probe.rows),
            all_keys,
            get_shuffle_partitions(probe.rows),
            probe.count,
        )
        return [hot_keys[all_keys.index(tuple(columns))] for columns in keys]

    def __bool__(self) -> bool:
        return self.condition != "false"

    @property
    def shuffle_keys(self) -> list[str]:
        return [*self.columns, _SALT_COLUMN] if self else list(self.columns)

    def spread(self, rows: DataFrame, spread_by: str) -> DataFrame:
        """Salt each hot key's rows with a hash of ``spread_by``, which is deterministic across task retries."""
        if not self:
            return rows
        return rows.selectExpr(
            "*",
            f"if({self.condition}, pmod(hash({spread_by}), {self.pieces}), 0) AS {_SALT_COLUMN}",
        )

    def replicate(self, table: DataFrame) -> DataFrame:
        """Replicate each hot key's rows once per salt bucket."""
        if not self:
            return table
        return table.selectExpr(
            "*",
            f"explode(sequence(0, if({self.condition}, {self.pieces} - 1, 0))) AS {_SALT_COLUMN}",
        )


@lru_cache(_STATS_CACHE_SIZE)
def _detect_hot_keys(
    scan: _ScanCacheKey,
    keys: tuple[tuple[str, ...], ...],
    partitions: int,
    row_count: int | None,
) -> list[HotKeys]:
    rows = scan.rows
    total_rows = max(scan.rows.count() if row_count is None else row_count, 1)
    partitions = max(partitions, math.ceil(total_rows / _ROWS_PER_TASK))
    sample_size = min(total_rows, _SAMPLED_ROWS_PER_PARTITION * partitions)

    def build_hash_expr(columns: Sequence[str]) -> str:
        # Hashes depend on the data type, and the other side of a join may store the same keys in a narrower type.
        cast_exprs = (
            f"try_cast({name} AS {rows.schema[name].dataType.simpleString()})"
            for name in columns
        )
        return f"xxhash64({', '.join(cast_exprs)})"

    sample = rows.selectExpr(
        f"array({', '.join(map(build_hash_expr, keys))}) AS prints"
    ).sample(sample_size / total_rows, seed=0)
    unpivot_exprs = (
        ["posexplode(prints) AS (key, value)"]
        if len(keys) > 1
        else ["0 AS key", "prints[0] AS value"]
    )
    counts = sample.selectExpr(*unpivot_exprs).groupBy("key", "value").count()
    hot_hashes_per_key = [defaultdict(list) for _ in keys]
    for key_index, key_hash, count in counts.filter(
        f"count > 1 AND count * {2 * partitions} >= {sample_size}"
    ).collect():
        hot_hashes_per_key[key_index][
            2 ** math.ceil(math.log2(8 * partitions * count / sample_size))
        ].append(key_hash)

    def build_hot_keys(
        columns: Sequence[str], hashes_by_bucket_count: Mapping[int, list[int]]
    ) -> HotKeys:
        cases = (
            f"WHEN {is_in(build_hash_expr(columns), hashes)} THEN {num_buckets}"
            for num_buckets, hashes in hashes_by_bucket_count.items()
        )
        condition = is_in(
            build_hash_expr(columns),
            (
                key_hash
                for hashes in hashes_by_bucket_count.values()
                for key_hash in hashes
            ),
        )
        if not hashes_by_bucket_count:
            return HotKeys(columns, total=total_rows)
        return HotKeys(columns, condition, f"CASE {' '.join(cases)} END", total_rows)

    return list(map(build_hot_keys, keys, hot_hashes_per_key))


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key, broadcasting it if it fits and salting hot keys if not.

    ``how`` is an inner or left-sided join type. ``spread_by`` must vary among the rows of one key.
    ``probe`` is a cheaper table with the same key distribution as ``rows``, used to detect hot keys.
    """
    return lookup_join_many(
        rows,
        {on if isinstance(on, str) else tuple(on): table},
        how,
        spread_by=spread_by,
        probe=probe,
    )


def lookup_join_many(
    rows: DataFrame,
    tables: Mapping[str | tuple[str, ...], DataFrame],
    how: str = "inner",
    *,
    spread_by: str,
    probe: DataFrame | SkewProbe | None = None,
) -> DataFrame:
    """Apply ``lookup_join`` to each of ``tables``, a mapping from join key to table, detecting hot keys only once."""
    for keys, table, hot_keys in _plan_joins(rows if probe is None else probe, tables):
        rows = _skew_aware_join(rows, table, keys, how, hot_keys, spread_by)
    return rows


def join_wide_tables(
    rows: DataFrame, tables: Mapping[str, DataFrame], *, spread_by: str
) -> DataFrame:
    """Join like an inner ``lookup_join_many``, but avoid shuffling text columns. ``rows`` should be cheap to rescan.

    Broadcastable tables with text are joined after the last shuffle. So are a large table's most frequent keys,
    whose rows skip the shuffle for that table. The output column order is not guaranteed.
    """
    source = rows
    broadcast_tables = []
    broadcast_subsets = []
    for keys, table, hot_keys in _plan_joins(source, tables):
        has_text = bool(_text_size_exprs(table))
        if has_text and hot_keys is None:
            broadcast_tables.append((keys, table))
        elif (
            has_text
            and (subset := _get_broadcast_subset(source, table, hot_keys)) is not None
        ):
            payload_col = f"_found_{len(broadcast_subsets)}"
            payload = F.struct(*table.drop(*keys).columns).alias(payload_col)
            frequent_keys = F.broadcast(subset.select(*keys))
            infrequent_rows = _skew_aware_join(
                rows.join(frequent_keys, keys, "anti"),
                table.select(*keys, payload),
                keys,
                "inner",
                hot_keys,
                spread_by,
            )
            rows = infrequent_rows.unionByName(
                rows.join(frequent_keys, keys, "semi"), allowMissingColumns=True
            )
            broadcast_subsets.append(
                (
                    keys[0],
                    payload_col,
                    subset.select(F.col(keys[0]).alias("_key"), payload.alias("_late")),
                )
            )
        else:
            rows = _skew_aware_join(rows, table, keys, "inner", hot_keys, spread_by)
    for key, payload_col, subset in broadcast_subsets:
        rows = rows.join(F.broadcast(subset), F.col(key) == F.col("_key"), "left")
        rows = (
            rows.withColumn(payload_col, F.coalesce(payload_col, "_late"))
            .select("*", f"{payload_col}.*")
            .drop(payload_col, "_key", "_late")
        )
    for keys, table in broadcast_tables:
        rows = rows.join(F.broadcast(table), keys)
    return rows


def _plan_joins(
    probe: DataFrame | SkewProbe, tables: Mapping[str | tuple[str, ...], DataFrame]
) -> list[tuple[list[str], DataFrame, HotKeys | None]]:
    """Return (join keys, table, hot keys in the probe) per table. Hot keys are None if the table can be broadcast."""
    spark = SkewProbe.of(probe).rows.sparkSession
    broadcast_flags = run_concurrently(
        spark, [partial(can_broadcast, table) for table in tables.values()]
    )
    joins = list(
        zip(
            ([on] if isinstance(on, str) else list(on) for on in tables),
            tables.values(),
            broadcast_flags,
        )
    )
    hot_keys = iter(
        HotKeys.find_each(
            probe, [keys for keys, _, is_broadcastable in joins if not is_broadcastable]
        )
    )
    return [
        (keys, table, None if is_broadcastable else next(hot_keys))
        for keys, table, is_broadcastable in joins
    ]


def _skew_aware_join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str,
    hot_keys: HotKeys | None,
    spread_by: str,
) -> DataFrame:
    if hot_keys is None:
        return rows.join(F.broadcast(table), keys, how)
    rows, table = hot_keys.spread(rows, spread_by), hot_keys.replicate(table)
    if hot_keys.total > get_shuffle_partitions(rows) * _ROWS_PER_TASK:
        rows, table = (
            repartition_by_row_count(side, hot_keys.shuffle_keys, hot_keys.total)
            for side in (rows, table)
        )
    return rows.join(disable_broadcast(table), hot_keys.shuffle_keys, how).drop(
        _SALT_COLUMN
    )


def _get_broadcast_subset(
    rows: DataFrame, table: DataFrame, hot_keys: HotKeys
) -> DataFrame | None:
    """Return the subset of ``table`` for the most frequent keys in a sample of ``rows``.

    Returns None if no subset both fits in a broadcast and covers enough of ``rows``.
    """
    keys = list(hot_keys.columns)
    max_keys = _get_broadcast_threshold(rows) // _BYTES_PER_POPULAR_KEY
    sample_size = max_keys * _SAMPLED_ROWS_PER_POPULAR_KEY
    if not 0 < sample_size <= hot_keys.total:
        return None
    counts = (
        rows.select(*keys)
        .sample(sample_size / hot_keys.total, seed=0)
        .groupBy(*keys)
        .agg(*named_columns(_wanted="count(*)"))
    )
    while max_keys:
        top_keys, metrics = materialize_with_metrics(
            counts.orderBy(F.desc("_wanted"), *keys).limit(max_keys),
            served="sum(_wanted)",
        )
        if (metrics["served"] or 0) < sample_size * _WORTHWHILE_SHARE:
            break
        subset = materialize(table.join(F.broadcast(top_keys), keys, "semi"))
        if can_broadcast(subset):
            return subset
        max_keys //= 4
    return None


def disable_broadcast(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join if Spark would otherwise auto-broadcast the table based on its size estimate."""
    return (
        table.hint("merge")
        if _estimate_size_bytes(table) <= _get_broadcast_threshold(table)
        else table
    )


@contextmanager
def repeated_lookup(
    rows: DataFrame, key: str, *, spread_by: str, probe: DataFrame | None = None
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins ``rows`` to any table on ``key``, for use in iterative jobs.

    The rows are salted, shuffled and sorted once, so each iteration shuffles only the small side.
    """
    probe = rows if probe is None else probe
    if _is_too_small_to_salt(probe):
        materialized = materialize(rows)
        yield lambda table: materialized.join(table, key)
        return
    hot_keys = HotKeys.find(probe, [key])
    keys = hot_keys.shuffle_keys
    partitioned = (
        hot_keys.spread(rows, spread_by)
        .repartition(get_shuffle_partitions(rows), *keys)
        .sortWithinPartitions(*keys)
    )
    with cached(partitioned):
        # Spark uses a cached table's partitioning only once the cache is populated.
        partitioned.count()
        yield lambda table: partitioned.join(
            hot_keys.replicate(table).hint("merge"), keys
        )


def with_group_minimum(
    rows: DataFrame,
    keys: Sequence[str],
    value_expr: str,
    output_col: str,
    *,
    spread_by: str,
    probe: DataFrame | SkewProbe | None = None,
) -> DataFrame:
    """Add the minimum of ``value_expr`` per group of ``keys`` as ``output_col``. Null keys compare as equal.

    Hot keys are salted, and their minimums (one row per key) are aggregated separately and broadcast-joined back.
    """
    hot_keys = HotKeys.find(rows if probe is None else probe, keys)
    bucket_min_expr = f"min({value_expr}) OVER (PARTITION BY {', '.join(hot_keys.shuffle_keys)}) AS {output_col}"
    result = hot_keys.spread(rows, spread_by).selectExpr("*", bucket_min_expr)
    if not hot_keys:
        return result
    group_key = named_columns(_group=f"struct({', '.join(keys)})")
    minimums = (
        rows.filter(hot_keys.condition)
        .groupBy(*group_key)
        .agg(*named_columns(_minimum=f"min({value_expr})"))
    )
    joined = result.select("*", *group_key).join(
        F.broadcast(minimums), "_group", "left"
    )
    return joined.selectExpr(
        *rows.columns, f"coalesce(_minimum, {output_col}) AS {output_col}"
    )
