"""Numbered selection lists of users, genres, titles and devices, plus overviews of the star schema.

Strings sort by their UTF-8 bytes, which puts accented initials after Z.
"""

from pyspark.sql import DataFrame

from viewmart.functions.expressions import literal
from viewmart.model import STAR_TABLES
from viewmart.operators.combine import count_rows
from viewmart.operators.ordering import number_rows, running_totals
from viewmart.star import Star

_POSITION_EXPR = "CAST(position AS INT) AS position"


def list_genres(star: Star) -> DataFrame:
    """Return the distinct genres, numbered in lexicographic order."""
    return number_rows(star.dim_title.select("genre").distinct(), ["genre"]).selectExpr(
        _POSITION_EXPR, "genre"
    )


def titles_in_genre(star: Star, genre: str | None = None) -> DataFrame:
    """Return titles numbered by name within each genre, optionally filtered to ``genre``."""
    titles = star.dim_title.select("genre", "title_id", "title", "duration_min")
    if genre is not None:
        titles = titles.filter(f"genre = {literal(genre)}")
    numbered = running_totals(
        titles, ["title", "title_id"], {"position": "1"}, within=["genre"]
    )
    return numbered.selectExpr(
        "genre", _POSITION_EXPR, "title_id", "title", "duration_min"
    )


def list_users(star: Star) -> DataFrame:
    """Return all users, numbered consecutively in id order."""
    columns = ("user_id", "user_name", "plan")
    return number_rows(star.dim_user.select(*columns), ["user_id"]).select(
        "position", *columns
    )


def list_devices(star: Star) -> DataFrame:
    """Return all devices, numbered consecutively in id order."""
    return number_rows(star.dim_device, ["device_id"]).selectExpr(
        _POSITION_EXPR, "device_id", "device_type", "os"
    )


def table_row_counts(star: Star) -> DataFrame:
    """Return the row counts of the five tables, ordered by table name."""
    return count_rows(
        {
            table.name: star.table(table)
            for table in sorted(STAR_TABLES, key=lambda table: table.name)
        }
    )


def viewing_history(star: Star) -> DataFrame:
    """Return every view with a matching user, title, device and date, denormalized for ad-hoc analysis."""
    return star.views(
        "view_id",
        "full_date",
        "user_id",
        "user_name",
        "plan",
        "title_id",
        "title",
        "genre",
        "device_type",
        "minutes_watched",
        "completed",
        "rating",
    )
