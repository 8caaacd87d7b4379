"""The ten dashboard datasets and their union as a single table of labelled values."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmart.functions.dates import MONTH_LABEL
from viewmart.functions.expressions import array_literal, literal, named_columns
from viewmart.functions.measures import COMPLETION_PCT, sum_expressions
from viewmart.functions.rounding import hours_to_tenths, whole_hours
from viewmart.model import DIM_DEVICE, DIM_TITLE
from viewmart.operators.combine import union_all
from viewmart.reports import standard
from viewmart.star import Star

HEADLINE_FIGURES = ("view_count", "total_hours", "completion_pct")


def kpi_totals(star: Star) -> DataFrame:
    """Return the overall view count, whole hours and completion rate. The last two are null if there are no views."""
    totals = star.totals(DIM_DEVICE).agg(
        *named_columns(
            **sum_expressions("view_count", "total_minutes", "completed_views")
        )
    )
    kpi_columns = named_columns(
        view_count="coalesce(view_count, 0)",
        total_hours=whole_hours("total_minutes"),
        completion_pct=COMPLETION_PCT,
    )
    return totals.select(*kpi_columns)


def kpi_top_title(star: Star) -> DataFrame:
    """Return the most viewed title."""
    return top_titles_series(star, k=1)


def kpi_top_user(star: Star) -> DataFrame:
    """Return the top user by watch time, with hours rounded to one decimal place."""
    top_user = standard.user_ranking(star, k=1)
    return top_user.selectExpr(
        "user_id", "user_name", f"{hours_to_tenths('total_minutes')} AS total_hours"
    )


def top_titles_series(star: Star, k: int = 8) -> DataFrame:
    """Return the ``k`` most viewed titles."""
    return standard.top_titles(star, k).drop("genre")


def monthly_minutes_series(star: Star) -> DataFrame:
    """Return minutes watched per ``YYYY-MM``, in date order."""
    return standard.monthly_audience(star).selectExpr(
        f"{MONTH_LABEL} AS period", "total_minutes"
    )


def device_views(star: Star) -> DataFrame:
    """Return view counts per device type, highest first."""
    return (
        standard.device_completion(star)
        .drop("completion_pct")
        .orderBy(F.desc("view_count"), "device_type")
    )


def device_completion_series(star: Star) -> DataFrame:
    """Return the completion rate per device type, highest first."""
    return standard.device_completion(star).drop("view_count")


def genre_views(star: Star) -> DataFrame:
    """Return view counts per genre, highest first."""
    genres = (
        star.viewed(DIM_TITLE)
        .groupBy("genre")
        .agg(*named_columns(**sum_expressions("view_count")))
    )
    return genres.orderBy(F.desc("view_count"), "genre")


def weekend_views(star: Star) -> DataFrame:
    """Return view counts for weekdays and weekends."""
    return standard.weekend_split(star).drop("avg_minutes")


def best_rated_table(star: Star, min_ratings: int = 10, k: int = 5) -> DataFrame:
    """Return the highest-rated titles with their genre."""
    top_rated = standard.get_highest_rated_titles(star, min_ratings, k)
    return top_rated.select("title_id", "title", "genre", "rating_count", "avg_rating")


@dataclass(frozen=True)
class Panel:
    """Mapping from a dataset's rows to dashboard entries, which are ordered by ``rank``, then ``tie``, then label."""

    dataset: Callable[[Star], DataFrame]
    label: str
    value: str
    rank: str = "-value"
    tie: str = "0"
    genre: str = "NULL"
    rating_count: str = "NULL"


def _unpivot_kpi_totals(star: Star) -> DataFrame:
    stack_args = ", ".join(
        f"'{name}', CAST({name} AS DOUBLE)" for name in HEADLINE_FIGURES
    )
    return kpi_totals(star).selectExpr(
        f"stack({len(HEADLINE_FIGURES)}, {stack_args}) AS (figure, amount)"
    )


PANELS = {
    "kpi_totals": Panel(
        _unpivot_kpi_totals,
        "figure",
        "amount",
        f"array_position({array_literal(HEADLINE_FIGURES)}, figure)",
    ),
    "kpi_top_title": Panel(kpi_top_title, "title", "view_count"),
    "kpi_top_user": Panel(kpi_top_user, "user_name", "total_hours"),
    "top_titles_series": Panel(
        top_titles_series, "title", "view_count", tie="title_id"
    ),
    "monthly_minutes_series": Panel(
        monthly_minutes_series, "period", "total_minutes", rank="0"
    ),
    "device_views": Panel(device_views, "device_type", "view_count"),
    "device_completion_series": Panel(
        device_completion_series, "device_type", "completion_pct"
    ),
    "genre_views": Panel(genre_views, "genre", "view_count"),
    "weekend_views": Panel(weekend_views, "period", "view_count", rank="0"),
    "best_rated_table": Panel(
        best_rated_table,
        "title",
        "avg_rating",
        tie="title_id",
        genre="genre",
        rating_count="rating_count",
    ),
}


def build_dashboard_entries(star: Star) -> DataFrame:
    """Union all panels into rows of panel, position, label, value, and the best-rated table's genre and rating_count.

    The panels need only ``star.totals``, so the fact table is not scanned when totals are precomputed.
    """
    entries = union_all(
        panel.dataset(star).selectExpr(
            f"{literal(name)} AS panel",
            f"{panel.label} AS label",
            f"CAST({panel.value} AS DOUBLE) AS value",
            f"CAST({panel.genre} AS STRING) AS genre",
            f"CAST({panel.rating_count} AS BIGINT) AS rating_count",
            f"CAST({panel.rank} AS DOUBLE) AS rank",
            f"CAST({panel.tie} AS BIGINT) AS tie",
        )
        for name, panel in PANELS.items()
    )
    position = (
        "row_number() OVER (PARTITION BY panel ORDER BY rank, tie, label) AS position"
    )
    return entries.selectExpr(
        "panel", position, "label", "value", "genre", "rating_count"
    )


def get_headline_kpis(entries: DataFrame) -> DataFrame:
    """Pivot the headline KPIs from the dashboard entries into a single row."""

    def kpi_expr(label: str) -> str:
        return f"max(value) FILTER (WHERE panel = 'kpi_totals' AND label = '{label}')"

    return entries.agg(
        *named_columns(
            view_count=f"CAST({kpi_expr('view_count')} AS BIGINT)",
            total_hours=f"CAST({kpi_expr('total_hours')} AS BIGINT)",
            completion_pct=kpi_expr("completion_pct"),
            top_title="max(label) FILTER (WHERE panel = 'kpi_top_title')",
            top_title_views="CAST(max(value) FILTER (WHERE panel = 'kpi_top_title') AS BIGINT)",
        )
    )
