"""Sampling weights that model real viewing: long-tailed users and titles, weekend peaks and audience growth."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from viewmart.functions.expressions import array_literal, literal, named_columns
from viewmart.functions.text import normalize_text
from viewmart.operators import draws
from viewmart.operators.combine import run_concurrently
from viewmart.operators.ordering import Order, number_rows
from viewmart.operators.raking import rake
from viewmart.sources.scratch import materialize
from viewmart.star import Star

DEFAULT_SEED = 42
DEFAULT_SAMPLE_SIZE = 650

# Viewing activity per plan relative to the mid-tier plan, and the view shares of the first five devices.
PLAN_MULTIPLIERS = {"free": 0.6, "basico": 1.0, "premium": 1.5}
DEVICE_SHARES = (0.30, 0.32, 0.16, 0.14, 0.08)


def rank_weights(df: DataFrame, order_by: Order, multiplier: str = "1") -> DataFrame:
    """Add each row's ``position`` and Zipf ``weight`` (multiplier / position). ``multiplier`` is a SQL expression."""
    return number_rows(df, order_by).selectExpr(
        "*", f"CAST({multiplier} AS DOUBLE) / position AS weight"
    )


def user_weights(
    dim_user: DataFrame,
    multipliers: Mapping[str, float] = PLAN_MULTIPLIERS,
    other_plans: float | None = None,
) -> DataFrame:
    """Return a Zipf weight per user, ranked by id and scaled by plan."""
    cases = " ".join(
        f"WHEN {literal(plan)} THEN {literal(factor)}"
        for plan, factor in multipliers.items()
    )
    multiplier = f"CASE plan {cases} ELSE {literal(other_plans)} END"
    return rank_weights(
        dim_user.select("user_id", "plan"), ["user_id"], multiplier
    ).drop("plan")


def title_weights(dim_title: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return a Zipf weight per title. The order is randomized so that popularity does not follow id order."""
    shuffled = draws.seeded_shuffle(dim_title.select("title_id"), "title_id", seed)
    return shuffled.selectExpr("*", "1 / shuffle_pos AS weight")


def device_weights(
    dim_device: DataFrame, shares: Sequence[float] = DEVICE_SHARES
) -> DataFrame:
    """Assign ``shares`` as device weights, round-robin in id order."""
    numbered = number_rows(dim_device.select("device_id"), ["device_id"], start=0)
    return numbered.selectExpr(
        "device_id", f"{array_literal(shares)}[position % {len(shares)}] AS weight"
    )


def calendar_weights(
    dim_date: DataFrame,
    weekend_multiplier: float = 1.8,
    base: float = 0.6,
    growth: float = 1.2,
) -> DataFrame:
    """Return a weight per date that rises linearly by ``growth`` over the calendar in id order, scaled on weekends.

    The date dimension is small enough to sort in a single partition.
    """
    days = dim_date.selectExpr(
        "*",
        "row_number() OVER (ORDER BY date_id) - 1 AS elapsed",
        "count(*) OVER () AS days",
    )
    trend = f"{literal(base)} + {literal(growth)} * elapsed / days"
    return days.selectExpr(
        "date_id",
        "full_date",
        f"({trend}) * if(is_weekend = 1, {literal(weekend_multiplier)}, 1) AS weight",
    )


def sample_views(
    star: Star, n: int = DEFAULT_SAMPLE_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``n`` views with replacement, weighted by minutes watched so that the sample represents watch time."""
    views = star.fact_view.select("view_id", "user_id", "title_id", "minutes_watched")
    return draws.weighted_sample(views, "view_id", "minutes_watched", n, seed)


def sample_view_keys(star: Star, n: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample ``n`` skewed combinations of existing user, title, device and date keys, for example for load testing."""
    users, titles, devices = run_concurrently(
        star.dim_date.sparkSession,
        [
            lambda: user_weights(star.dim_user, other_plans=1.0).drop("position"),
            lambda: title_weights(star.dim_title, seed).withColumnRenamed(
                "shuffle_pos", "title_pos"
            ),
            lambda: device_weights(star.dim_device),
        ],
    )
    days = calendar_weights(star.dim_date).drop("full_date")
    weights_by_key = {
        "user_id": users,
        "title_id": titles,
        "device_id": devices,
        "date_id": days,
    }
    sampled = draws.sample_combinations(weights_by_key, n, seed)
    return sampled.select(
        "draw_id", "user_id", "title_id", "title_pos", "device_id", "date_id"
    )


def rake_weights(star: Star, iterations: int = 20) -> DataFrame:
    """Return raking weights that make users with views representative of all users by plan, age and country.

    Ages are bucketed by decade, and country names are normalized for case, surrounding whitespace and Unicode form.
    """
    raking_variables = {
        "plan": "plan",
        "decade": "floor(age / 10)",
        "country": normalize_text("country"),
    }
    viewers = (
        star.fact_view.select("user_id")
        .distinct()
        .selectExpr("user_id", "true AS is_viewer")
    )
    users = materialize(
        star.dim_user.select("user_id", *named_columns(**raking_variables)).join(
            viewers, "user_id", "left"
        )
    )
    return rake(
        users, list(raking_variables), "is_viewer", key="user_id", rounds=iterations
    ).select("user_id", "weight")
