"""Weight a sample to a population's marginal totals by iterative proportional fitting (Deming and Stephan, 1940).

Rows with equal traits get equal weights, so fitting needs only the contingency table of the traits.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from viewmart.functions.expressions import named_columns
from viewmart.operators.skew import lookup_join, lookup_join_many
from viewmart.sources.scratch import materialize, materialize_with_metrics


def rake(
    rows: DataFrame,
    traits: Sequence[str],
    sample_condition: str,
    *,
    key: str,
    rounds: int,
    max_local_cells: int = 1 << 18,
) -> DataFrame:
    """Return the rows matching ``sample_condition``, with a ``weight`` that makes them representative of all rows.

    Each round rescales the weights to match the population's marginal totals for each of the non-null ``traits``
    in turn. A value that is missing from the sample cannot be weighted, so rows with such a value are excluded
    from the population. ``key`` uniquely identifies a row.

    Up to ``max_local_cells`` trait combinations are fitted on the driver. Larger tables take one Spark job per step,
    with the same results.
    """
    cells = materialize(
        rows.groupBy(*traits).agg(
            *named_columns(
                population="count(*)", sampled=f"count_if({sample_condition})"
            )
        )
    )
    sampled_values = {
        trait: cells.filter("sampled > 0").select(trait).distinct() for trait in traits
    }
    cells = lookup_join_many(
        cells, sampled_values, "left_semi", spread_by=", ".join(traits)
    )
    cells, metrics = materialize_with_metrics(
        cells.selectExpr("*", "monotonically_increasing_id() AS cell"), count="count(*)"
    )
    fit = _fit_in_memory if metrics["count"] <= max_local_cells else _fit_distributed
    weights = fit(cells, traits, rounds).select(*traits, "weight")
    return lookup_join(
        rows.filter(sample_condition), materialize(weights), traits, spread_by=key
    ).select(*rows.columns, "weight")


def _fit_in_memory(cells: DataFrame, traits: Sequence[str], rounds: int) -> DataFrame:
    """Fit the weights on the driver. Trait values may be long strings, so only their 64-bit hashes are collected."""
    hashed_traits = named_columns(**{trait: f"xxhash64({trait})" for trait in traits})
    table = cells.select("cell", "population", "sampled", *hashed_traits).toArrow()
    table = table.sort_by([(trait, "ascending") for trait in traits])
    population = table["population"].to_numpy()
    sampled = table["sampled"].to_numpy()
    weights = np.ones(len(table))
    for codes in [
        np.unique(table[trait], return_inverse=True)[1] for trait in traits
    ] * rounds:
        weights *= (
            np.bincount(codes, population) / np.bincount(codes, sampled * weights)
        )[codes]
    return cells.join(
        cells.sparkSession.createDataFrame(
            pa.table({"cell": table["cell"], "weight": weights})
        ),
        "cell",
    )


def _fit_distributed(cells: DataFrame, traits: Sequence[str], rounds: int) -> DataFrame:
    weighted = cells.selectExpr("*", "1D AS weight")
    for trait in list(traits) * rounds:
        factors = materialize(
            weighted.groupBy(trait).agg(
                *named_columns(factor="sum(population) / sum(sampled * weight)")
            )
        )
        with_factors = lookup_join(
            weighted, factors, trait, spread_by="cell", probe=cells
        )
        weighted = materialize(
            with_factors.selectExpr(*cells.columns, "weight * factor AS weight")
        )
    return weighted
