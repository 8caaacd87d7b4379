"""Title-level analyses: scorecards, rankings, long-tail distribution and drop-off curves."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmart.functions.expressions import named_columns
from viewmart.functions.measures import (
    AVG_RATING,
    COMPLETION_PCT,
    MEASURES,
    sum_expressions,
)
from viewmart.model import DIM_TITLE
from viewmart.operators.coverage import greedy_max_coverage
from viewmart.operators.ordering import running_totals
from viewmart.operators.overlap import find_most_similar_items
from viewmart.operators.skew import disable_broadcast
from viewmart.star import Star

DEPTHS_PCT = range(10, 101, 10)


def title_scorecard(star: Star) -> DataFrame:
    """Return reach, repeat viewing, exact median minutes, completion and rating for every title in the catalogue.

    The median is computed from a per-title histogram of minutes watched, to avoid sorting a popular title's views.
    """
    reach = (
        star.fact_view.groupBy("title_id", "user_id")
        .count()
        .groupBy("title_id")
        .agg(*named_columns(viewers="count(*)", repeat_viewers="count_if(count > 1)"))
    )
    histogram = star.summarize("title_id", "minutes_watched").selectExpr(
        "*",
        "sum(view_count) OVER (PARTITION BY title_id ORDER BY minutes_watched) AS views_through",
        "sum(view_count) OVER (PARTITION BY title_id) AS all_views",
    )
    lower_median_expr = (
        "min(minutes_watched) FILTER (WHERE 2 * views_through >= all_views)"
    )
    upper_median_expr = (
        "min(minutes_watched) FILTER (WHERE 2 * views_through > all_views)"
    )
    totals = histogram.groupBy("title_id").agg(
        *named_columns(
            median_minutes=f"{lower_median_expr} / 2 + {upper_median_expr} / 2",
            **sum_expressions(*MEASURES),
        )
    )
    count_columns = [
        "view_count",
        "viewers",
        "repeat_viewers",
        "total_minutes",
        "rating_count",
    ]
    titles = star.dim_title.join(
        totals.join(reach, "title_id"), "title_id", "left"
    ).fillna(0, count_columns)
    ratio_columns = named_columns(completion_pct=COMPLETION_PCT, avg_rating=AVG_RATING)
    return titles.select(
        "title_id", "title", *count_columns, "median_minutes", *ratio_columns
    )


def title_long_tail(star: Star) -> DataFrame:
    """Rank all titles by view count, with the cumulative share of views at each position."""
    titles = star.dim_title.join(star.totals(DIM_TITLE), "title_id", "left")
    titles = titles.selectExpr("title_id", "coalesce(view_count, 0) AS view_count")
    running_total_exprs = {"position": "1", "views_through": "view_count"}
    ranked = running_totals(
        titles, [F.desc("view_count"), "title_id"], running_total_exprs
    )
    cumulative_share = F.try_divide(
        "views_through", ranked.selectExpr("sum(view_count)").scalar()
    )
    return ranked.withColumn("cumulative_share", cumulative_share).drop("views_through")


def monthly_genre_charts(star: Star, k: int = 5) -> DataFrame:
    """Return the top ``k`` titles by views per month and genre, with their previous month's rank, even if beyond ``k``."""
    counts = star.summarize("month_start", "genre", "title_id").select(
        "month_start", "genre", "title_id", "view_count"
    )
    ranked = running_totals(
        counts,
        [F.desc("view_count"), "title_id"],
        {"place": "1"},
        within=["month_start", "genre"],
    )
    previous_ranks = ranked.selectExpr(
        "title_id",
        "add_months(month_start, 1) AS month_start",
        "place AS previous_place",
    )
    top_titles = ranked.filter(f"place <= {k}").join(
        previous_ranks, ["title_id", "month_start"], "left"
    )
    return top_titles.join(
        disable_broadcast(star.dim_title.select("title_id", "title")), "title_id"
    ).selectExpr(
        "month_start",
        "genre",
        "CAST(place AS INT) AS position",
        "title_id",
        "title",
        "view_count",
        "CAST(previous_place AS INT) AS previous_position",
    )


def watch_depth(star: Star) -> DataFrame:
    """Count views that reach at least 10%, 20%, ..., 100% of a title's duration, per content type and device type."""
    histogram = star.summarize(
        "content_type", "device_type", "duration_min", "minutes_watched"
    ).filter("duration_min > 0")
    depth_count_exprs = (
        f"({depth}, sum(if(100L * minutes_watched >= {depth}L * duration_min, view_count, 0)))"
        for depth in DEPTHS_PCT
    )
    curves = histogram.groupBy("content_type", "device_type").agg(
        *named_columns(
            all_views="sum(view_count)", curve=f"array({', '.join(depth_count_exprs)})"
        )
    )
    return curves.selectExpr(
        "*", "inline(curve) AS (depth_pct, reached_views)"
    ).selectExpr(
        "content_type",
        "device_type",
        "depth_pct",
        "reached_views",
        "reached_views / all_views AS reached_share",
    )


def co_viewed_titles(star: Star, k: int = 5, min_shared_viewers: int = 2) -> DataFrame:
    """Return each title's ``k`` most similar titles by the exact Jaccard similarity of their audiences."""
    user_titles = star.fact_view.selectExpr("user_id AS member", "title_id AS item")
    similar_titles = find_most_similar_items(user_titles, k, min_shared_viewers)
    return similar_titles.toDF(
        "title_id", "position", "other_title_id", "shared_viewers", "similarity"
    )


def widest_reach_titles(star: Star, k: int = 20) -> DataFrame:
    """Select up to ``k`` titles by greedy maximum coverage, each adding the most viewers not yet covered."""
    user_titles = star.views("user_id", "title_id", known=[DIM_TITLE]).toDF(
        "member", "item"
    )
    coverage = greedy_max_coverage(user_titles, k).toDF(
        "title_id", "position", "new_viewers", "reached_viewers", "viewers"
    )
    selected_titles = (
        star.dim_title.join(F.broadcast(coverage), "title_id")
        .orderBy("position")
        .limit(k)
    )
    return selected_titles.select(
        "position", "title_id", "title", "viewers", "new_viewers", "reached_viewers"
    )
