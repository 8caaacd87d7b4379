"""Approximate audience metrics from mergeable sketches, avoiding the shuffle of every viewer that exact results need."""

from pyspark.sql import DataFrame

from viewmart.functions.expressions import array_literal, literal, named_columns
from viewmart.operators.ordering import number_rows
from viewmart.operators.ranges import explode_range
from viewmart.star import Star

PERCENTILES = (25, 50, 75, 90, 99)

# 2^15 registers give a standard error of about 0.6% in 32 KB.
_VIEWER_SKETCH = "hll_sketch_agg(user_id, 15)"
# Merge the per-partition sketches in 64 groups first, so that no single task has to merge them all.
_MERGE_GROUP = "spark_partition_id() % 64 AS merge_group"


def reach_sketches(star: Star) -> DataFrame:
    """Return the exact ``view_count`` and a HyperLogLog ``sketch`` of viewers per genre and month."""
    views = star.views("genre", "month_start", "user_id").selectExpr("*", _MERGE_GROUP)
    partial_sketches = views.groupBy("genre", "month_start", "merge_group").agg(
        *named_columns(views="count(*)", sketch=_VIEWER_SKETCH)
    )
    return partial_sketches.groupBy("genre", "month_start").agg(
        *named_columns(view_count="sum(views)", sketch="hll_union_agg(sketch)")
    )


def genre_reach(sketches: DataFrame) -> DataFrame:
    """Cube view counts and estimated distinct viewers by genre and month. Null marks a rolled-up dimension."""
    return sketches.cube("genre", "month_start").agg(
        *named_columns(
            view_count="sum(view_count)",
            viewers="hll_sketch_estimate(hll_union_agg(sketch))",
        )
    )


def genre_overlap(star: Star) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of viewed genres."""
    genre_sketches = (
        star.views("genre", "user_id")
        .selectExpr("*", _MERGE_GROUP)
        .groupBy("genre", "merge_group")
        .agg(*named_columns(sketch=_VIEWER_SKETCH))
        .groupBy("genre")
        .agg(*named_columns(sketch="hll_union_agg(sketch)"))
    )
    genres = number_rows(
        genre_sketches.selectExpr("*", "hll_sketch_estimate(sketch) AS viewers"),
        ["genre"],
    )
    genres_a, genres_b = (
        genres.toDF(*(f"{name}_{suffix}" for name in genres.columns)) for suffix in "ab"
    )
    pairs = explode_range(
        genres_b.select("position_b"),
        "1L",
        "position_b - 1",
        "position_a",
        row_key="position_b",
    )
    intersection_expr = "greatest(viewers_a + viewers_b - either_viewers, 0)"
    estimates = named_columns(
        either_viewers="hll_sketch_estimate(hll_union(sketch_a, sketch_b))",
        both_viewers=f"least({intersection_expr}, viewers_a, viewers_b, either_viewers)",
    )
    return (
        pairs.join(genres_a, "position_a")
        .join(genres_b, "position_b")
        .select("genre_a", "genre_b", *estimates)
    )


def minutes_quantiles(star: Star) -> DataFrame:
    """Compute percentiles of minutes watched per content type and device type.

    Whole minutes have low cardinality, so a histogram serves as a lossless sketch that merges by summing counts.
    """
    group_columns = ("content_type", "device_type")
    histogram = (
        star.views(*group_columns, "minutes_watched")
        .groupBy(*group_columns, "minutes_watched")
        .count()
    )
    group_window = f"PARTITION BY {', '.join(group_columns)}"
    cumulative_window = f"{group_window} ORDER BY minutes_watched"
    rank_columns = named_columns(
        view_count=f"sum(count) OVER ({group_window})",
        rank=f"sum(count) OVER ({cumulative_window})",
    )
    candidates = histogram.select("*", *rank_columns).selectExpr(
        "*", f"explode({array_literal(PERCENTILES)}) AS percentile"
    )
    quantiles = candidates.filter(
        "100 * rank >= percentile * view_count AND 100 * (rank - count) < percentile * view_count"
    )
    return quantiles.selectExpr(
        *group_columns, "percentile", "view_count", "minutes_watched AS minutes"
    )


def hit_titles(star: Star, min_share: float = 0.005) -> DataFrame:
    """Return every title with at least ``min_share`` of all views, with estimated view counts.

    Titles up to 20% below the threshold may also be returned. A frequent-items sketch with n counters has an
    error of less than 3.5 / n of all views, which here is 5% of ``min_share``.
    """
    num_counters = round(70 / min_share)
    partial_sketches = (
        star.fact_view.selectExpr("title_id", _MERGE_GROUP)
        .groupBy("merge_group")
        .agg(
            *named_columns(
                views="count(*)",
                sketch=f"approx_top_k_accumulate(title_id, {num_counters})",
            )
        )
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {round(2 / min_share)})"
    # Group by a constant so that empty input yields no rows, which avoids reading an empty sketch.
    merged = partial_sketches.groupBy(*named_columns(everything="true")).agg(
        *named_columns(views="sum(views)", leaders=top_k_expr)
    )
    estimates = merged.selectExpr(
        "views", "inline(leaders) AS (title_id, estimated_views)"
    )
    return estimates.filter(
        f"estimated_views >= {literal(0.9 * min_share)} * views"
    ).drop("views")
