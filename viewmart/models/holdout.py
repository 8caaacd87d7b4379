"""Split the viewing history by date into a training set and a holdout set."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from viewmart.functions.expressions import literal
from viewmart.model import DIMENSIONS
from viewmart.sources.scratch import materialize_with_metrics
from viewmart.star import Star

HOLDOUT_DAYS = 90


@dataclass(frozen=True)
class HoldoutSplit:
    """Training (``past``) and holdout rows. ``start`` is a SQL expression for the first holdout date."""

    past: DataFrame
    holdout: DataFrame
    start: str


def join_view_dimensions(star: Star, *columns: str) -> DataFrame:
    """Return full_date and the given columns for views with a matching row in all four dimensions."""
    return star.views("full_date", *columns, known=DIMENSIONS)


def split_by_date(
    df: DataFrame,
    days: int = HOLDOUT_DAYS,
    latest: str = "full_date",
    keep: str = "true",
) -> HoldoutSplit:
    """Filter by the ``keep`` predicate and split on full_date into training and holdout sets.

    The holdout spans ``days`` days ending on the maximum of ``latest``, which is computed before filtering.
    """
    df, metrics = materialize_with_metrics(
        df, keep, last_day=f"max(unix_date({latest}))"
    )
    start = f"date_from_unix_date({literal(metrics['last_day'])} - {days - 1})"
    return HoldoutSplit(
        df.filter(f"full_date < {start}"), df.filter(f"full_date >= {start}"), start
    )
