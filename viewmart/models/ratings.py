"""Baseline rating model: global mean plus user bias and title bias."""

from pyspark.sql import DataFrame

from viewmart.functions.expressions import literal, named_columns
from viewmart.models.effects import fit_title_effects, with_effects
from viewmart.models.holdout import join_view_dimensions, split_by_date
from viewmart.sources.scratch import materialize_with_metrics
from viewmart.star import Star

# Fallback for the global mean when there are no ratings.
_RATING_MIDPOINT = 3.0


def adjusted_title_ratings(
    star: Star, shrinkage: float = 10, num_iterations: int = 10
) -> DataFrame:
    """Return each rated title's raw mean rating and its rating adjusted for user bias and sample size."""
    grouped_ratings = star.fact_view.filter("rating IS NOT NULL").groupBy(
        "user_id", "title_id"
    )
    mean_sql = "sum(rating_sum) / sum(weight)"
    rating_totals, metrics = materialize_with_metrics(
        grouped_ratings.agg(
            *named_columns(weight="count(*)", rating_sum="sum(rating)")
        ),
        mean=mean_sql,
    )
    global_mean = literal(metrics["mean"] or _RATING_MIDPOINT)
    observations = rating_totals.selectExpr(
        "user_id",
        "title_id",
        "weight",
        f"rating_sum - weight * {global_mean} AS residual",
    )
    effects = fit_title_effects(observations, shrinkage, num_iterations)
    title_stats = rating_totals.groupBy("title_id").agg(
        *named_columns(rating_count="sum(weight)", mean_rating=mean_sql)
    )
    return title_stats.join(effects, "title_id").selectExpr(
        *title_stats.columns, f"{global_mean} + effect AS adjusted_rating"
    )


def predict_ratings(star: Star, shrinkage: float = 3) -> DataFrame:
    """Predict the rating of each rated holdout view from the ratings before the holdout."""
    columns = ("view_id", "user_id", "title_id", "rating")
    split = split_by_date(
        join_view_dimensions(star, *columns), keep="rating IS NOT NULL"
    )
    train, holdout = split.past, split.holdout
    global_mean = literal(
        train.selectExpr("avg(rating)").first()[0] or _RATING_MIDPOINT
    )
    scored = with_effects(
        holdout,
        train.selectExpr("*", "1 AS weight", f"rating - {global_mean} AS residual"),
        shrinkage,
    )
    return scored.selectExpr(
        *columns,
        f"round(least(greatest({global_mean} + effect, 1), 5), 6) AS predicted_rating",
    )
