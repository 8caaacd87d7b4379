"""Bootstrap confidence intervals for reported rates and means."""

from pyspark.sql import DataFrame

from viewmart.functions.expressions import named_columns
from viewmart.operators.bootstrap import bootstrap_ratio_intervals
from viewmart.operators.skew import lookup_join
from viewmart.reports.standard import get_highest_rated_titles
from viewmart.sources.scratch import materialize
from viewmart.star import Star


def completion_intervals(
    star: Star, by: str = "device_type", resamples: int = 1000, seed: int = 42
) -> DataFrame:
    """Compute the completion percentage and its 95% bootstrap interval, grouped by any star schema column.

    A user's views are correlated, so this is a cluster bootstrap that resamples users with all their views. Treating
    the views as independent would give intervals that are far too narrow.
    """
    user_totals = star.summarize(by, "user_id")
    intervals = bootstrap_ratio_intervals(
        user_totals,
        [by],
        "100 * completed_views",
        "view_count",
        resamples=resamples,
        seed=seed,
    )
    return intervals.toDF(
        by, "viewers", "view_count", "completion_pct", "low_pct", "high_pct"
    )


def rating_intervals(
    star: Star, min_ratings: int = 10, k: int = 5, resamples: int = 1000, seed: int = 42
) -> DataFrame:
    """Compute the exact mean rating and its 95% bootstrap interval for each title in ``get_highest_rated_titles``.

    Users are resampled with all their ratings of a title, so many ratings from one user widen the interval instead
    of narrowing it. If all raters agree, the interval has zero width. The intervals do not correct for the selection
    bias from choosing titles by their high means.
    """
    top_titles = materialize(
        get_highest_rated_titles(star, min_ratings, k).select("title_id", "title")
    )
    rated_views = star.fact_view.filter("rating IS NOT NULL").select(
        "view_id", "title_id", "user_id", "rating"
    )
    ratings = lookup_join(
        rated_views,
        top_titles.select("title_id"),
        "title_id",
        "left_semi",
        spread_by="view_id",
    )
    user_totals = ratings.groupBy("title_id", "user_id").agg(
        *named_columns(rating_sum="sum(rating)", rating_count="count(*)")
    )
    intervals = bootstrap_ratio_intervals(
        user_totals,
        ["title_id"],
        "rating_sum",
        "rating_count",
        resamples=resamples,
        seed=seed,
    )
    intervals = intervals.toDF(
        "title_id", "raters", "rating_count", "avg_rating", "low_rating", "high_rating"
    )
    return top_titles.join(intervals, "title_id")
