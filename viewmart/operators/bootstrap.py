"""Confidence intervals for ratios of sums, using the Poisson bootstrap (Hanley and MacGibbon, 2006).

Each resample gives every unit an independent Poisson(1) weight, so all resamples are computed in a single pass.
Units with equal totals are interchangeable, and m of them have a combined Poisson(m) weight. One draw per distinct
(numerator, denominator) pair is therefore enough, and resampling cost does not grow with the number of units.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from viewmart.functions.expressions import array_literal, named_columns
from viewmart.operators.skew import get_shuffle_partitions

_DRAWS_PER_BATCH = 1 << 20


def bootstrap_ratio_intervals(
    units: DataFrame,
    by: Sequence[str],
    numerator: str,
    denominator: str,
    *,
    confidence: float = 0.95,
    resamples: int = 1000,
    seed: int = 42,
) -> DataFrame:
    """Return each group's ``units`` count, summed ``denominator``, ``ratio`` of sums, and ``low`` and ``high`` bounds.

    The input has one row per independent unit and group; ``numerator`` and ``denominator`` are integer SQL expressions.
    Bounds are percentiles over the resamples where the ratio is defined. Intervals are per group, not simultaneous.
    Draws depend only on the seed and each group's totals, so partitioning and task retries do not affect them.
    """
    if not 0 < confidence < 1 or resamples < 1:
        raise ValueError(
            "the confidence must lie between 0 and 1, and there must be a resample"
        )

    def add_poisson_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(_DRAWS_PER_BATCH // resamples + 1):
                rngs = map(
                    np.random.default_rng, chunk["_seed"].to_numpy().view(np.uint64)
                )
                unit_counts = chunk["_alike"].to_pylist()
                weights = [
                    np.append(count, rng.poisson(count, resamples))
                    for rng, count in zip(rngs, unit_counts)
                ]
                yield chunk.append_column(
                    "_taken", pa.array(weights, pa.list_(pa.int64()))
                )

    pair_counts = units.groupBy(
        *by, *named_columns(_above=numerator, _below=denominator)
    ).agg(*named_columns(_alike="count(*)"))
    pair_counts = pair_counts.selectExpr(
        "*", f"xxhash64({', '.join([f'{seed}L', *by])}, _above, _below) AS _seed"
    )
    resampled = pair_counts.repartition(get_shuffle_partitions(pair_counts), "_seed")
    resampled = resampled.mapInArrow(
        add_poisson_weights, f"{pair_counts.schema.toDDL()}, _taken array<bigint>"
    )

    # Resample 0 is the original sample, in which every unit has weight 1.
    weighted_sums = named_columns(
        units="sum(_times)",
        denominator="sum(_times * _below)",
        _total="sum(_times * _above)",
    )
    totals = (
        resampled.selectExpr("*", "posexplode(_taken) AS (_resample, _times)")
        .groupBy(*by, "_resample")
        .agg(*weighted_sums)
    )
    ratios = totals.selectExpr("*", "try_divide(_total, denominator) AS ratio")
    observed_aggs = {
        name: f"max({name}) FILTER (WHERE _resample = 0)"
        for name in ("units", "denominator", "ratio")
    }
    bounds_sql = f"percentile(ratio, {array_literal([(1 - confidence) / 2, (1 + confidence) / 2])}) FILTER (WHERE _resample > 0)"
    intervals = ratios.groupBy(*by).agg(
        *named_columns(**observed_aggs, _bounds=bounds_sql)
    )
    return intervals.selectExpr(
        *by, *observed_aggs, "_bounds[0] AS low", "_bounds[1] AS high"
    )
