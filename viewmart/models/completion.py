"""Predict view completion from features available when playback starts."""

from pyspark.sql import DataFrame

from viewmart.functions.expressions import literal, named_columns
from viewmart.models.effects import with_effects
from viewmart.models.holdout import join_view_dimensions, split_by_date
from viewmart.operators.skew import lookup_join
from viewmart.sources.scratch import materialize_with_metrics
from viewmart.star import Star

_CONTEXT_COLUMNS = ("device_type", "content_type", "length_band")
_LENGTH_BAND = "floor(2 * log2(greatest(duration_min, 1))) AS length_band"
# Smoothing prior: at this many historical views, a context's rate and the global rate have equal weight.
_CONTEXT_PRIOR_VIEWS = 30


def predict_completion(star: Star, shrinkage: float = 3) -> DataFrame:
    """Predict the completion probability of each holdout view.

    The baseline is the historical rate for the view's context: device type, content type and duration bucket. User
    and title effects on the log-odds come from one Newton step of a ridge-penalised logistic regression.
    """
    columns = (
        "view_id",
        "user_id",
        "title_id",
        "completed",
        "device_type",
        "content_type",
        "duration_min",
    )
    split = split_by_date(
        join_view_dimensions(star, *columns)
        .selectExpr("*", _LENGTH_BAND)
        .drop("duration_min")
    )

    context_counts, metrics = materialize_with_metrics(
        split.past.groupBy(*_CONTEXT_COLUMNS).agg(
            *named_columns(views="count(*)", finished="count_if(completed = 1)")
        ),
        rate="(coalesce(sum(finished), 0) + 1) / (coalesce(sum(views), 0) + 2)",
    )
    global_rate = literal(metrics["rate"])
    smoothed_rate = f"(finished + {_CONTEXT_PRIOR_VIEWS} * {global_rate}) / (views + {_CONTEXT_PRIOR_VIEWS})"
    rates = context_counts.selectExpr(*_CONTEXT_COLUMNS, f"{smoothed_rate} AS rate")

    residuals = lookup_join(
        split.past, rates, _CONTEXT_COLUMNS, spread_by="view_id"
    ).selectExpr(
        "*", "rate * (1 - rate) AS weight", "if(completed = 1, 1, 0) - rate AS residual"
    )
    scored = with_effects(split.holdout, residuals, shrinkage, probe=split.past)
    scored = lookup_join(
        scored,
        rates,
        _CONTEXT_COLUMNS,
        "left",
        spread_by="view_id",
        probe=split.holdout,
    )
    odds_against = f"(1 / coalesce(rate, {global_rate}) - 1) * exp(-effect)"
    return scored.selectExpr(
        "view_id", "completed", f"round(1 / (1 + {odds_against}), 6) AS probability"
    )
