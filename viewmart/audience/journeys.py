"""Transitions between consecutive views. Each user's views are ordered by date, then by view ID."""

from pyspark.sql import DataFrame

from viewmart.functions.expressions import named_columns
from viewmart.operators.graph import connected_components, page_rank
from viewmart.operators.ordering import with_previous
from viewmart.operators.skew import lookup_join
from viewmart.sources.scratch import materialize
from viewmart.star import Star


def device_switching(star: Star) -> DataFrame:
    """Count total and same-title transitions per device type pair, with each pair's share of its source type."""
    transitions = _with_previous_view(
        star, from_type="device_type", from_title="title_id"
    ).filter("from_type IS NOT NULL")
    counts = transitions.groupBy(
        "from_type", *named_columns(to_type="device_type")
    ).agg(
        *named_columns(
            move_count="count(*)", same_title_moves="count_if(title_id = from_title)"
        )
    )
    return counts.selectExpr(
        "*", "move_count / sum(move_count) OVER (PARTITION BY from_type) AS move_share"
    )


def title_flow_rank(
    star: Star, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank over the title transition graph. Scores sum to 1."""
    titles, transitions = _build_title_graph(star)
    return page_rank(titles.select("id"), transitions, iterations, damping).toDF(
        "title_id", "score"
    )


def title_families(
    star: Star, min_transitions: int = 2, max_views_per_transition: int = 10
) -> DataFrame:
    """Find connected components of titles often watched consecutively, such as sequels and companion titles.

    Two titles share an edge if they have at least ``min_transitions`` transitions, counting both directions,
    and neither title has more than ``max_views_per_transition`` views per transition between them.
    """
    titles, transitions = _build_title_graph(star)
    pairs = transitions.groupBy(
        *named_columns(src="least(src, dst)", dst="greatest(src, dst)")
    ).agg(*named_columns(weight="sum(weight)"))
    edges = pairs.filter(f"weight >= {min_transitions}")
    for endpoint, other_endpoint in (("src", "dst"), ("dst", "src")):
        edges_with_views = lookup_join(
            edges,
            titles.withColumnRenamed("id", endpoint),
            endpoint,
            spread_by=other_endpoint,
            probe=transitions,
        )
        edges = edges_with_views.filter(
            f"{max_views_per_transition} * weight >= views"
        ).drop("views")
    return connected_components(titles.select("id"), edges).toDF(
        "title_id", "family_id", "family_size"
    )


def _with_previous_view(star: Star, **lag_columns: str) -> DataFrame:
    views = star.views("user_id", "full_date", "view_id", *lag_columns.values())
    return with_previous(
        views, "user_id", ["full_date", "view_id"], lag_columns, probe=star.fact_view
    )


def _build_title_graph(star: Star) -> tuple[DataFrame, DataFrame]:
    """Return vertices (id, views) for viewed titles and edges (src, dst, weight) for transitions, without self-loops."""
    grouped_views = _with_previous_view(star, src="title_id").groupBy(
        "src", *named_columns(dst="title_id")
    )
    transitions = materialize(grouped_views.agg(*named_columns(weight="count(*)")))
    titles = transitions.groupBy(*named_columns(id="dst")).agg(
        *named_columns(views="sum(weight)")
    )
    return materialize(titles), transitions.filter("src != dst")
