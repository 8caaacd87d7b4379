"""Audience trends over time.

Views are first deduplicated to each user's active days or months, so the work per user is bounded by the
number of calendar periods rather than by the user's view count.
"""

from pyspark.sql import DataFrame

from viewmart.functions.dates import calendar_month_diff
from viewmart.functions.expressions import named_columns
from viewmart.functions.measures import sum_expressions
from viewmart.model import DIM_DATE
from viewmart.operators.ranges import fill_gaps
from viewmart.sources.scratch import materialize
from viewmart.star import Star

ACTIVITY_WINDOWS = (1, 7, 30)


def monthly_growth(star: Star) -> DataFrame:
    """Return monthly minutes watched per genre, with running totals and month-over-month growth.

    Each genre's missing months are zero-filled between the first and last month with views in any genre.
    """
    monthly_totals = materialize(
        star.summarize("genre", "month_start").select(
            "genre", "month_start", "total_minutes"
        )
    )
    month_spine = monthly_totals.agg(
        *named_columns(first_month="min(month_start)", last_month="max(month_start)")
    ).selectExpr(
        f"transform(sequence(0, {calendar_month_diff('first_month', 'last_month')}), n -> add_months(first_month, n))"
    )
    genres = (
        monthly_totals.select("genre")
        .distinct()
        .withColumn("months", month_spine.scalar())
    )
    zero_rows = genres.selectExpr(
        "genre", "explode(months) AS month_start", "0L AS total_minutes"
    )
    filled_totals = (
        monthly_totals.unionByName(zero_rows)
        .groupBy("genre", "month_start")
        .agg(*named_columns(**sum_expressions("total_minutes")))
    )

    genre_window = "OVER (PARTITION BY genre ORDER BY month_start)"
    previous_minutes_expr = f"lag(total_minutes) {genre_window}"
    return filled_totals.selectExpr(
        "*",
        f"sum(total_minutes) {genre_window} AS running_minutes",
        f"try_divide(100 * (total_minutes - {previous_minutes_expr}), {previous_minutes_expr}) AS growth_pct",
    )


def daily_active_users(star: Star) -> DataFrame:
    """Return daily view counts with exact active user counts over trailing 1-, 7- and 30-day windows.

    A user is counted through their latest visit on or before each day. Visits are therefore aggregated by date
    and by how many days they remain the latest, and only those counts are exploded over the following days.
    """
    days_as_latest_expr = (
        f"least(datediff(next_visit, full_date), {max(ACTIVITY_WINDOWS)})"
    )
    visit_counts = (
        _visits(star, "full_date")
        .groupBy("full_date", *named_columns(days_as_latest=days_as_latest_expr))
        .count()
    )
    active_user_exprs = {
        f"users_{window_days}d": f"if(days_later < {window_days}, count, 0)"
        for window_days in ACTIVITY_WINDOWS
    }
    user_counts = visit_counts.selectExpr(
        "*", "explode(sequence(0, days_as_latest - 1)) AS days_later"
    ).select(
        *named_columns(
            full_date="date_add(full_date, days_later)",
            view_count="0L",
            **active_user_exprs,
        )
    )
    view_counts = star.viewed(DIM_DATE).select("full_date", "view_count")
    grouped_by_date = user_counts.unionByName(
        view_counts, allowMissingColumns=True
    ).groupBy("full_date")

    daily_counts = fill_gaps(
        grouped_by_date.agg(
            *named_columns(**sum_expressions("view_count", *active_user_exprs))
        ),
        "full_date",
        "day",
    )
    last_viewed_expr = "max(if(view_count > 0, full_date, NULL)) OVER () AS last_viewed"
    return (
        daily_counts.selectExpr("*", last_viewed_expr)
        .filter("full_date <= last_viewed")
        .drop("last_viewed")
    )


def viewer_lifecycle(star: Star) -> DataFrame:
    """Count new, retained and returning viewers per month, and viewers who lapsed since the previous month."""
    month_gap_expr = calendar_month_diff("previous_visit", "month_start")
    lifecycle_columns = named_columns(
        active_users="count(*)",
        new_users="count_if(previous_visit IS NULL)",
        retained_users=f"count_if({month_gap_expr} = 1)",
        returning_users=f"count_if({month_gap_expr} > 1)",
    )
    monthly_counts = fill_gaps(
        _visits(star, "month_start").groupBy("month_start").agg(*lifecycle_columns),
        "month_start",
        "month",
    )
    previous_active_expr = "lag(active_users, 1, 0) OVER (ORDER BY month_start)"
    return monthly_counts.selectExpr(
        "*", f"{previous_active_expr} - retained_users AS lapsed_users"
    )


def cohort_retention(star: Star) -> DataFrame:
    """Return the share of each signup cohort that is active in the signup month and in each later month."""
    cohorts = star.dim_user.selectExpr(
        "user_id", "trunc(signup_date, 'MM') AS cohort_month"
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        *named_columns(cohort_size="count(*)")
    )
    active_counts = (
        star.summarize("user_id", "month_start")
        .join(cohorts, "user_id")
        .filter("month_start >= cohort_month")
        .groupBy(
            "cohort_month",
            *named_columns(
                month_offset=calendar_month_diff("cohort_month", "month_start")
            ),
        )
        .agg(*named_columns(active_users="count(*)"))
    )
    return active_counts.join(cohort_sizes, "cohort_month").selectExpr(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "active_users",
        "active_users / cohort_size AS retention",
    )


def viewing_streaks(star: Star) -> DataFrame:
    """Return each viewer's active days, number of consecutive-day streaks and longest streak (earliest on ties)."""
    # Gaps and islands: date and visit index increase together within a streak, so their difference identifies it.
    grouped_visits = _visits(star, "full_date").groupBy(
        "user_id", *named_columns(run="unix_date(full_date) - visit")
    )
    streaks = grouped_visits.agg(
        *named_columns(days="CAST(count(*) AS INT)", start="min(full_date)")
    )
    return streaks.groupBy("user_id").agg(
        *named_columns(
            active_days="CAST(sum(days) AS INT)",
            streak_count="CAST(count(*) AS INT)",
            longest_days="max(days)",
            longest_start="min_by(start, (-days, start))",
        )
    )


def _visits(star: Star, period_column: str) -> DataFrame:
    """Return one row per user and active period, with the zero-based visit index and previous and next visit dates."""
    active_dates = (
        star.views("user_id", period_column)
        .groupBy("user_id")
        .agg(*named_columns(dates=f"sort_array(collect_set({period_column}))"))
    )
    return active_dates.selectExpr(
        "*", f"posexplode(dates) AS (visit, {period_column})"
    ).select(
        "user_id",
        period_column,
        "visit",
        *named_columns(
            previous_visit="get(dates, visit - 1)", next_visit="get(dates, visit + 1)"
        ),
    )
