"""The ten standard audience reports.

Views are aggregated by id before any dimension is joined, so a hot title or user key reaches the
shuffle as one row per task. Titles and users that share a name are not merged, and ties go to the lowest id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmart.functions.dates import DAY_TYPE_LABEL
from viewmart.functions.expressions import named_columns
from viewmart.functions.measures import (
    AVG_MINUTES,
    AVG_RATING,
    COMPLETION_PCT,
    sum_expressions,
)
from viewmart.model import DIM_DATE, DIM_DEVICE, DIM_TITLE, DIM_USER
from viewmart.operators.ordering import top_per_group
from viewmart.star import Star


def top_titles(star: Star, k: int = 5) -> DataFrame:
    """Return the ``k`` most viewed titles."""
    titles = star.viewed(DIM_TITLE).select("title_id", "title", "genre", "view_count")
    return titles.orderBy(F.desc("view_count"), "title_id").limit(k)


def user_ranking(star: Star, k: int = 10) -> DataFrame:
    """Return the top ``k`` users by minutes watched. Ties share a rank and leave a gap after it.

    The limit retains all higher-ranked users, so ranking after it still gives the global rank.
    """
    users = star.viewed(DIM_USER).select(
        "user_id", "user_name", "plan", "total_minutes"
    )
    order = (F.desc("total_minutes"), "user_id")
    top_users = users.orderBy(*order).limit(k)
    return top_users.selectExpr(
        "*", "rank() OVER (ORDER BY total_minutes DESC) AS user_rank"
    ).orderBy(*order)


def device_completion(star: Star) -> DataFrame:
    """Return the percentage of completed views per device type, highest first."""
    totals = (
        star.viewed(DIM_DEVICE)
        .groupBy("device_type")
        .agg(*named_columns(**sum_expressions("view_count", "completed_views")))
    )
    rates = totals.selectExpr(
        "device_type", "view_count", f"{COMPLETION_PCT} AS completion_pct"
    )
    return rates.orderBy(F.desc("completion_pct"), "device_type")


def monthly_audience(star: Star) -> DataFrame:
    """Return view counts and minutes watched for each month with views, in date order."""
    totals = (
        star.viewed(DIM_DATE)
        .groupBy("year", "month")
        .agg(*named_columns(**sum_expressions("view_count", "total_minutes")))
    )
    return totals.orderBy("year", "month")


def genre_by_plan(star: Star) -> DataFrame:
    """Return view counts per genre within each subscription plan, highest first."""
    view_counts = star.summarize("plan", "genre").select("plan", "genre", "view_count")
    return view_counts.orderBy("plan", F.desc("view_count"), "genre")


def top_user_per_plan(star: Star) -> DataFrame:
    """Return the top user by watch time for each subscription plan."""
    top_users = top_per_group(
        star.viewed(DIM_USER), ["plan"], [F.desc("total_minutes"), "user_id"], 1
    )
    return top_users.select("plan", "user_id", "user_name", "total_minutes")


def get_highest_rated_titles(star: Star, min_ratings: int, k: int) -> DataFrame:
    """Return the top ``k`` titles by rounded average rating, with all their columns and measures."""
    rated = star.viewed(DIM_TITLE).filter(f"rating_count >= {max(min_ratings, 1)}")
    return (
        rated.selectExpr("*", f"{AVG_RATING} AS avg_rating")
        .orderBy(F.desc("avg_rating"), "title_id")
        .limit(k)
    )


def best_rated_titles(star: Star, min_ratings: int = 10, k: int = 5) -> DataFrame:
    """Return the ``k`` highest-rated titles with at least ``min_ratings`` ratings."""
    return get_highest_rated_titles(star, min_ratings, k).select(
        "title_id", "title", "rating_count", "avg_rating"
    )


def weekend_split(star: Star) -> DataFrame:
    """Return view counts and average minutes per view for weekends and weekdays."""
    periods = star.viewed(DIM_DATE).groupBy(*named_columns(period=DAY_TYPE_LABEL))
    totals = periods.agg(
        *named_columns(**sum_expressions("view_count", "total_minutes"))
    )
    return totals.selectExpr("period", "view_count", f"{AVG_MINUTES} AS avg_minutes")


def above_average_users(star: Star) -> DataFrame:
    """Return users whose watch time exceeds the mean across all users with views, highest first."""
    totals = star.totals(DIM_USER).filter("user_id IS NOT NULL")
    # An integer exceeds the mean if and only if it exceeds the floor of the mean.
    mean = totals.selectExpr(
        "(sum(total_minutes) - pmod(sum(total_minutes), count(*))) div count(*)"
    )
    above_average = star.describe(
        totals.filter(F.expr("total_minutes") > mean.scalar()), DIM_USER
    )
    return above_average.select("user_id", "user_name", "total_minutes").orderBy(
        F.desc("total_minutes"), "user_id"
    )


def content_mix(star: Star) -> DataFrame:
    """Return view counts by content type and age rating."""
    view_counts = (
        star.viewed(DIM_TITLE)
        .groupBy("content_type", "age_rating")
        .agg(*named_columns(**sum_expressions("view_count")))
    )
    return view_counts.orderBy("content_type", F.desc("view_count"), "age_rating")


REPORTS = {
    report.__name__: report
    for report in (
        top_titles,
        user_ranking,
        device_completion,
        monthly_audience,
        genre_by_plan,
        top_user_per_plan,
        best_rated_titles,
        weekend_split,
        above_average_users,
        content_mix,
    )
}
