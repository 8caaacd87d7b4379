"""Recommend unwatched titles based on user genre preferences and title popularity.

A title's score for a user is its share of its genre's viewers times the number of titles that the user has
watched in that genre, plus its share of all viewers times a prior that compensates for a short history.

Every title belongs to two candidate pools (the ``shelf`` column): its genre and the whole catalogue, each ranked by
viewer count. The ranking within a pool is the same for all users, so a user who has watched n of its titles has
their top k among the first n + k. Lower-ranked titles cannot reach the top k and are pruned before scoring.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmart.functions.expressions import literal, named_columns
from viewmart.models.holdout import join_view_dimensions, split_by_date
from viewmart.operators.ordering import running_totals, top_per_group
from viewmart.operators.ranges import explode_range
from viewmart.operators.skew import lookup_join
from viewmart.sources.scratch import materialize
from viewmart.star import Star

_CANDIDATE_POOLS_SQL = "explode(array(concat('genre:', genre), 'all')) AS shelf"


def recommend_titles(star: Star, k: int = 10, prior_titles: float = 10) -> DataFrame:
    """Return the top ``k`` unwatched titles for every user with views before the holdout."""
    user_titles = join_view_dimensions(star, "user_id", "title_id", "genre").groupBy(
        "user_id", "title_id", "genre"
    )
    split = split_by_date(
        user_titles.agg(
            *named_columns(full_date="min(full_date)", last_date="max(full_date)")
        ),
        latest="last_date",
    )
    return recommend_from(split.past, k, prior_titles)


def recommend_from(
    watched: DataFrame, k: int = 10, prior_titles: float = 10
) -> DataFrame:
    """Return each user's top ``k`` unwatched titles, given one row per watched (user_id, title_id) with its genre."""
    popularity = watched.groupBy("title_id", "genre").agg(
        *named_columns(viewers="count(*)")
    )
    pools = popularity.selectExpr("title_id", "viewers", _CANDIDATE_POOLS_SQL)
    ranked_pools = running_totals(
        pools, [F.desc("viewers"), "title_id"], {"place": "1"}, within=["shelf"]
    )

    # Deduplicate titles retrieved from both pools by taking the max: the genre pool gives the full score.
    candidates = _generate_candidates(
        _compute_user_preferences(watched, ranked_pools, prior_titles), ranked_pools, k
    )
    scored = candidates.groupBy("user_id", "title_id").agg(
        *named_columns(score="max(score)")
    )
    unwatched = scored.join(watched, ["user_id", "title_id"], "left_anti")
    top_k = top_per_group(unwatched, ["user_id"], [F.desc("score"), "title_id"], k)
    return top_k.select("user_id", "position", "title_id", "score")


def _compute_user_preferences(
    watched: DataFrame, ranked_pools: DataFrame, prior_titles: float
) -> DataFrame:
    """Return the watched count (``seen``), pool size and score per viewer (``liking``) for each user and pool."""
    pool_sizes = ranked_pools.groupBy("shelf").agg(
        *named_columns(shelf_titles="count(*)", shelf_viewers="sum(viewers)")
    )
    watched_by_pool = watched.selectExpr("user_id", _CANDIDATE_POOLS_SQL)
    watched_counts = watched_by_pool.groupBy("user_id", "shelf").agg(
        *named_columns(seen="count(*)")
    )
    affinity_sql = f"if(shelf = 'all', 0, seen / shelf_viewers) + {literal(prior_titles / max(watched.count(), 1))}"
    preferences = lookup_join(
        watched_counts, pool_sizes, "shelf", spread_by="user_id", probe=watched_by_pool
    )
    return materialize(
        preferences.select(
            "user_id",
            "shelf",
            "seen",
            "shelf_titles",
            *named_columns(liking=affinity_sql),
        )
    )


def _generate_candidates(
    preferences: DataFrame, ranked_pools: DataFrame, k: int
) -> DataFrame:
    """Return user_id, title_id and score for every title that could be in a user's top ``k``, watched or not."""
    # A pool with a title at rank n + k has k unwatched titles scoring at least as high, giving a pruning threshold.
    cutoff_ranks = preferences.selectExpr("*", f"seen + {k} AS place")
    rank_ranges = lookup_join(
        cutoff_ranks,
        ranked_pools.drop("title_id"),
        ["shelf", "place"],
        "left",
        spread_by="user_id",
    ).selectExpr(
        "user_id",
        "shelf",
        "liking",
        "least(place, shelf_titles) AS depth",
        "max(coalesce(liking * viewers, 0)) OVER (PARTITION BY user_id) AS bar",
    )
    candidate_ranks = explode_range(
        rank_ranges, "1L", "depth", "place", row_key="user_id"
    )
    skew_probe = preferences.selectExpr("shelf", f"explode(sequence(1L, {k})) AS place")
    candidates = lookup_join(
        candidate_ranks,
        ranked_pools,
        ["shelf", "place"],
        spread_by="user_id",
        probe=skew_probe,
    )
    return candidates.selectExpr("*", "liking * viewers AS score").filter(
        "score >= bar"
    )
