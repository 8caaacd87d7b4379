"""Audience cube with exact distinct viewer counts at every aggregation level."""

from pyspark.sql import DataFrame

from viewmart.functions.dates import QUARTER_LABEL
from viewmart.functions.expressions import named_columns
from viewmart.functions.measures import sum_expressions
from viewmart.operators.skew import repartition_by_row_count
from viewmart.star import Star

_VIEW_DIMENSIONS = ("genre", "device_type", "period")
_ADDITIVE_MEASURES = ("view_count", "total_minutes", "completed_views")
_VIEWS_PER_EXPAND_TASK = 500_000


def audience_cube(star: Star) -> DataFrame:
    """Return totals for every combination of plan, genre, device type and quarter. Null marks a rolled-up dimension.

    Users are encoded in 64-bit bitmap words, which are merged into subtotals with a bitwise OR. Each user has one
    plan, so viewer counts are additive across plans and only the other three dimensions need to be expanded.
    Expansion runs after repartitioning by word, so per-word subtotals are never shuffled. The partition count
    scales with the number of views to keep task size stable.
    """
    num_views = star.fact_view.count()
    group_keys = ["word", "plan", *_VIEW_DIMENSIONS]
    views = star.views(
        "user_id",
        "plan",
        "genre",
        "device_type",
        "year",
        "quarter",
        "minutes_watched",
        "completed",
    )
    views = views.select(
        "*",
        *named_columns(
            period=QUARTER_LABEL, word="shiftright(user_id, 6)", bit="int(user_id & 63)"
        ),
    )
    bitmaps = (
        repartition_by_row_count(views, group_keys, num_views)
        .groupBy(*group_keys)
        .agg(
            *named_columns(
                users="bit_or(shiftleft(1L, bit))",
                view_count="count(*)",
                total_minutes="sum(minutes_watched)",
                completed_views="count_if(completed = 1)",
            )
        )
    )
    # Expand manually, because grouping sets would make Spark discard the existing partitioning by word.
    masked_dims = {
        dim: f"if(getbit(subset, {bit}) = 1, {dim}, NULL)"
        for bit, dim in enumerate(_VIEW_DIMENSIONS)
    }
    per_plan = (
        repartition_by_row_count(bitmaps, ["word"], num_views, _VIEWS_PER_EXPAND_TASK)
        .selectExpr(
            "*", f"explode(sequence(0, {2 ** len(_VIEW_DIMENSIONS) - 1})) AS subset"
        )
        .groupBy("word", "plan", "subset", *named_columns(**masked_dims))
        .agg(
            *named_columns(
                viewers="bit_count(bit_or(users))",
                **sum_expressions(*_ADDITIVE_MEASURES),
            )
        )
        .groupBy("plan", *_VIEW_DIMENSIONS)
        .agg(*named_columns(**sum_expressions("viewers", *_ADDITIVE_MEASURES)))
    )
    return per_plan.groupingSets(
        [["plan", *_VIEW_DIMENSIONS], _VIEW_DIMENSIONS], "plan", *_VIEW_DIMENSIONS
    ).agg(
        *named_columns(
            **sum_expressions(
                "view_count", "viewers", "total_minutes", "completed_views"
            )
        )
    )
