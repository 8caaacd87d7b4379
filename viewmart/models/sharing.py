"""Detect account sharing and unattended playback."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmart.functions.expressions import literal, named_columns, concat_matching_names
from viewmart.model import DIM_DEVICE
from viewmart.sources.scratch import materialize
from viewmart.star import Star

_MINUTES_PER_DAY = 1440
_SIGNALS = ("ln(view_count)", "multi_device_share", "effective_genres")


def detect_shared_accounts(
    star: Star,
    prior_views: int = 30,
    min_score: float = 4.0,
    loop_views_per_title: int = 12,
) -> DataFrame:
    """Return accounts that look shared or unattended, ordered by descending score.

    ``sharing_score`` sums an account's z-scores for view volume, share of multi-device days and genre diversity.
    Every account is scored, but those with few views are down-weighted: at ``prior_views`` views, an account's
    score and its weight in the population statistics are halved. ``reasons`` lists the rules that
    matched:

    - ``several_people``: all three z-scores are positive and the score is at least ``min_score``.
    - ``parallel_playback``: more than 24 hours watched in one day, with each view capped at its title's duration.
    - ``unattended_player``: the same titles played repeatedly, almost always on one device per day.
    """
    accounts = materialize(_compute_account_features(star))
    weight_sql = f"(view_count / (view_count + {prior_views}))"

    def build_stats_sql(signal: str) -> str:
        mean, mean_square = (
            f"sum({weight_sql} * pow({signal}, {power})) / sum({weight_sql})"
            for power in (1, 2)
        )
        return f"struct({mean}, sqrt(greatest({mean_square} - pow({mean}, 2), 0)))"

    signal_stats = accounts.selectExpr(*map(build_stats_sql, _SIGNALS)).first()
    z_scores = [
        (
            f"({signal} - {literal(mean)}) / {literal(stddev)}"
            if stddev and stddev > 1e-6
            else "0D"
        )
        for signal, (mean, stddev) in zip(_SIGNALS, signal_stats)
    ]
    is_looping = f"{weight_sql} * view_count >= {loop_views_per_title} * title_count"
    rules = {
        "several_people": f"least({', '.join(z_scores)}) > 0 AND sharing_score >= {literal(min_score)}",
        "parallel_playback": f"peak_daily_minutes > {_MINUTES_PER_DAY}",
        "unattended_player": f"{is_looping} AND multi_device_share < 0.05",
    }
    scored = accounts.selectExpr(
        "*", f"round({weight_sql} * ({' + '.join(z_scores)}), 3) AS sharing_score"
    )
    flagged = scored.selectExpr(
        "*", f"{concat_matching_names(rules)} AS reasons"
    ).filter("reasons != ''")
    return flagged.orderBy(F.desc("sharing_score"), "user_id")


def _compute_account_features(star: Star) -> DataFrame:
    """Compute each account's view volume, device usage and effective number of genres (exponential of entropy)."""
    views = star.views(
        "user_id",
        "title_id",
        "genre",
        "device_id",
        "full_date",
        "minutes_watched",
        "duration_min",
        known=[DIM_DEVICE],
    )
    daily_usage = views.groupBy("user_id", "full_date").agg(
        *named_columns(
            minutes="sum(least(minutes_watched, duration_min))",
            on_several="min(device_id) < max(device_id)",
        )
    )
    usage_features = daily_usage.groupBy("user_id").agg(
        *named_columns(
            active_days="count(*)",
            peak_daily_minutes="max(minutes)",
            multi_device_share="avg(int(on_several))",
        )
    )
    entropy_sql = "ln(sum(views)) - sum(views * ln(views)) / sum(views)"
    genre_features = (
        views.groupBy("user_id", "genre")
        .agg(*named_columns(views="count(*)", titles="count(DISTINCT title_id)"))
        .groupBy("user_id")
        .agg(
            *named_columns(
                view_count="sum(views)",
                title_count="sum(titles)",
                effective_genres=f"round(exp({entropy_sql}), 6)",
            )
        )
    )
    return (
        star.dim_user.select("user_id", "plan")
        .join(genre_features, "user_id")
        .join(usage_features, "user_id")
    )
