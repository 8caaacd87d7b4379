"""Account profiles and audience breakdowns by plan, country and age."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmart.functions.expressions import named_columns, is_in
from viewmart.functions.measures import sum_expressions
from viewmart.functions.text import normalize_text
from viewmart.model import AGE_RATINGS, DIM_USER
from viewmart.operators.ordering import running_totals
from viewmart.operators.skew import lookup_join
from viewmart.sources.scratch import materialize
from viewmart.star import Star

ENGAGEMENT_PERCENTILES = (50, 90, 99)

_VIEWER_COUNT = "count_if(view_count > 0)"


def user_profiles(star: Star) -> DataFrame:
    """Return each account's totals, first and last view dates, top genre and device type, and rank by minutes."""
    profiles = materialize(
        star.dim_user.select("user_id").join(
            _aggregate_viewer_profiles(star), "user_id", "left"
        )
    )

    # Rank the distinct totals, since there are far fewer of them than users.
    histogram = (
        profiles.filter("view_count > 0")
        .groupBy("total_minutes")
        .agg(*named_columns(users="count(*)"))
    )
    cumulative = running_totals(
        histogram, [F.desc("total_minutes")], {"users_through": "users"}
    )
    ranks = cumulative.selectExpr(
        "total_minutes", "users_through - users + 1 AS user_rank"
    )
    ranked = lookup_join(profiles, ranks, "total_minutes", "left", spread_by="user_id")
    return ranked.select(*profiles.columns, "user_rank").fillna(
        0, ["view_count", "total_minutes", "title_count"]
    )


def plan_engagement(star: Star) -> DataFrame:
    """Return the mean and exact percentiles of minutes per account by plan, including accounts with no views."""
    histogram = (
        _accounts_with_totals(star)
        .groupBy("plan", "total_minutes")
        .agg(*named_columns(users="count(*)", viewers=_VIEWER_COUNT))
    )
    cumulative = running_totals(
        histogram, ["total_minutes"], {"users_through": "users"}, within=["plan"]
    )
    plan_sizes = cumulative.groupBy("plan").agg(*named_columns(accounts="sum(users)"))
    percentiles = {
        f"p{percent}_minutes": f"min(total_minutes) FILTER (WHERE 100 * users_through >= {percent} * accounts)"
        for percent in ENGAGEMENT_PERCENTILES
    }
    return (
        lookup_join(cumulative, plan_sizes, "plan", spread_by="total_minutes")
        .groupBy("plan", "accounts")
        .agg(
            *named_columns(
                viewers="sum(viewers)",
                avg_minutes="sum(users * total_minutes) / accounts",
                **percentiles,
            )
        )
    )


def free_heavy_viewers(star: Star) -> DataFrame:
    """Return upgrade candidates: free-plan viewers with strictly more minutes than over half of premium viewers."""
    viewers = star.viewed(DIM_USER).filter("plan IN ('free', 'premium')")
    viewers = viewers.selectExpr(
        "user_id",
        "user_name",
        "total_minutes",
        "if(plan = 'premium', 1, 0) AS is_premium",
    )
    # Sort free users first on ties so that premium users with equal minutes are excluded from premium_below.
    cumulative = running_totals(
        viewers,
        ["total_minutes", "is_premium", "user_id"],
        {"premium_below": "is_premium"},
    )
    premium_share = F.try_divide(
        "premium_below", cumulative.selectExpr("sum(is_premium)").scalar()
    )
    free_viewers = cumulative.filter("is_premium = 0").drop("is_premium")
    return free_viewers.withColumn("premium_share", premium_share).filter(
        "premium_share > 0.5"
    )


def country_age_audience(star: Star) -> DataFrame:
    """Aggregate accounts and viewing by age decade and country, normalizing case, whitespace and Unicode form."""
    measures = ("accounts", "viewers", "view_count", "total_minutes")
    by_raw_country = (
        _accounts_with_totals(star)
        .groupBy("country", *named_columns(age_decade="age - pmod(age, 10)"))
        .agg(
            *named_columns(
                accounts="count(*)",
                viewers=_VIEWER_COUNT,
                **sum_expressions("view_count", "total_minutes"),
            )
        )
    )
    normalized = by_raw_country.selectExpr(
        f"{normalize_text('country')} AS country", "age_decade", *measures
    )
    return normalized.groupBy("country", "age_decade").agg(
        *named_columns(**sum_expressions(*measures))
    )


def underage_viewing(star: Star) -> DataFrame:
    """Return total views per age rating, plus the views, user count and minutes of users below that age."""
    min_age = f"if({is_in('age_rating', filter(str.isdigit, AGE_RATINGS))}, CAST(age_rating AS INT), NULL)"
    viewers = star.summarize("user_id", "age", "age_rating").selectExpr(
        "*", f"age < {min_age} AS is_underage"
    )
    return viewers.groupBy("age_rating").agg(
        *named_columns(
            view_count="sum(view_count)",
            underage_views="sum(if(is_underage, view_count, 0))",
            underage_users="count_if(is_underage)",
            underage_minutes="sum(if(is_underage, total_minutes, 0))",
        )
    )


def _aggregate_viewer_profiles(star: Star) -> DataFrame:
    """Aggregate profile columns for each user with views, computing the top genre and device type in one scan."""
    views = star.views(
        "user_id", "title_id", "genre", "device_type", "full_date", "minutes_watched"
    )
    title_keys = ["user_id", "genre", "title_id"]
    device_keys = ["user_id", "device_type"]
    title_and_device_totals = views.groupingSets(
        [title_keys, device_keys], *title_keys, "device_type"
    ).agg(
        *named_columns(views="count(*)", minutes="sum(minutes_watched)"),
        *named_columns(first_view="min(full_date)", last_view="max(full_date)"),
    )
    # After the grouping sets, each row has either a genre or a device type.
    date_range_aggs = {"first_view": "min(first_view)", "last_view": "max(last_view)"}
    genre_and_device_totals = title_and_device_totals.groupBy(
        "user_id", "genre", "device_type"
    ).agg(
        *named_columns(
            titles="count(title_id)",
            **sum_expressions("views", "minutes"),
            **date_range_aggs,
        )
    )
    return genre_and_device_totals.groupBy("user_id").agg(
        *named_columns(
            view_count="sum(views) FILTER (WHERE genre IS NOT NULL)",
            total_minutes="sum(minutes) FILTER (WHERE genre IS NOT NULL)",
            title_count="sum(titles)",
            **date_range_aggs,
            top_genre="min_by(genre, (-views, genre)) FILTER (WHERE genre IS NOT NULL)",
            top_device_type="min_by(device_type, (-views, device_type)) FILTER (WHERE device_type IS NOT NULL)",
        )
    )


def _accounts_with_totals(star: Star) -> DataFrame:
    """Return every account with its view_count and total_minutes, defaulting to 0 for accounts with no views."""
    measures = ["view_count", "total_minutes"]
    return star.dim_user.join(
        star.totals(DIM_USER).select("user_id", *measures), "user_id", "left"
    ).fillna(0, measures)
