"""Plausibility checks that flag stored rows for review even though they satisfy the schema constraints."""

from pyspark.sql import DataFrame

from viewmart.functions.expressions import literal, named_columns
from viewmart.model import DIMENSIONS, FACT_VIEW
from viewmart.operators.combine import union_all
from viewmart.operators.skew import lookup_join, with_group_minimum
from viewmart.star import Star

FLAGS = {
    "over_duration": "minutes_watched > duration_min",
    "early_completion": "completed = 1 AND minutes_watched < floor(9L * duration_min / 10)",
    "before_signup": "full_date < signup_date",
    "before_release": "year(full_date) < release_year",
    "repeated": "view_id > first_copy",
}


def find_implausible_views(star: Star) -> DataFrame:
    """Return views that are inconsistent with their title or user, or duplicate an earlier view except for the id.

    A flag is false when the dimension row it depends on is missing.
    """
    non_key_cols = [column for column in FACT_VIEW.columns if column != FACT_VIEW.key]
    views = with_group_minimum(
        star.fact_view, non_key_cols, "view_id", "first_copy", spread_by="view_id"
    )
    for dim_df in (
        star.dim_date.select("date_id", "full_date"),
        star.dim_title.select("title_id", "duration_min", "release_year"),
        star.dim_user.select("user_id", "signup_date"),
    ):
        views = lookup_join(
            views,
            dim_df,
            dim_df.columns[0],
            "left",
            spread_by="view_id",
            probe=star.fact_view,
        )
    flagged = views.select(
        "view_id",
        *named_columns(
            **{name: f"({predicate}) IS TRUE" for name, predicate in FLAGS.items()}
        ),
    )
    return flagged.filter(" OR ".join(FLAGS))


def find_unused_dimension_rows(star: Star) -> DataFrame:
    """Return the users, titles, devices and dates that no view references."""
    return union_all(
        star.table(dimension)
        .join(star.totals(dimension), dimension.key, "left_anti")
        .selectExpr(
            f"{literal(dimension.name)} AS table_name", f"{dimension.key} AS row_id"
        )
        for dimension in DIMENSIONS
    )
