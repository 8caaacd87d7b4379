"""Columns, keys and constraints for the five star schema tables and their source feeds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from viewmart.functions.expressions import is_in

# Allowed values for the star schema's enum columns.
PLANS = ("free", "basico", "premium")
CONTENT_TYPES = ("filme", "serie")
AGE_RATINGS = ("L", "10", "12", "14", "16", "18")


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. The first column is the primary key, and columns are required unless in ``optional``.

    ``domains`` maps a column to its SQL check constraint. ``parents`` are the tables referenced by foreign keys,
    each of which has the same name as the parent's primary key.
    """

    name: str
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()
    domains: Mapping[str, str] = field(default_factory=dict)
    also_unique: tuple[str, ...] = ()
    parents: tuple[Table, ...] = ()

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def file_name(self) -> str:
        return f"{self.name}.parquet"

    @property
    def mandatory(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]

    @property
    def unique(self) -> list[str]:
        return [self.key, *self.also_unique]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def plus(self, **columns: str) -> Table:
        """Return a table with the same name and ``columns`` appended. Other fields are reset to their defaults."""
        return Table(self.name, {**self.columns, **columns})


DIM_USER = Table(
    "dim_user",
    {
        "user_id": "bigint",
        "user_name": "string",
        "age": "int",
        "country": "string",
        "plan": "string",
        "signup_date": "date",
    },
    domains={"age": "age >= 0", "plan": is_in("plan", PLANS)},
)

DIM_TITLE = Table(
    "dim_title",
    {
        "title_id": "bigint",
        "title": "string",
        "content_type": "string",
        "genre": "string",
        "release_year": "int",
        "duration_min": "int",
        "age_rating": "string",
    },
    domains={
        "content_type": is_in("content_type", CONTENT_TYPES),
        "duration_min": "duration_min > 0",
        "age_rating": is_in("age_rating", AGE_RATINGS),
    },
)

DIM_DEVICE = Table(
    "dim_device", {"device_id": "bigint", "device_type": "string", "os": "string"}
)

DIM_DATE = Table(
    "dim_date",
    {
        "date_id": "bigint",
        "full_date": "date",
        "weekday_name": "string",
        "month": "int",
        "year": "int",
        "quarter": "int",
        "is_weekend": "int",
    },
    domains={"is_weekend": "is_weekend IN (0, 1)"},
    also_unique=("full_date",),
)

DIMENSIONS = (DIM_USER, DIM_TITLE, DIM_DEVICE, DIM_DATE)

FACT_VIEW = Table(
    "fact_view",
    {
        "view_id": "bigint",
        "user_id": "bigint",
        "title_id": "bigint",
        "device_id": "bigint",
        "date_id": "bigint",
        "minutes_watched": "int",
        "completed": "int",
        "rating": "int",
    },
    optional=("rating",),
    domains={
        "minutes_watched": "minutes_watched >= 0",
        "completed": "completed IN (0, 1)",
        "rating": "rating BETWEEN 1 AND 5",
    },
    parents=DIMENSIONS,
)

STAR_TABLES = (*DIMENSIONS, FACT_VIEW)

# A bulk export has one unvalidated raw table per star schema table, with line_id giving the load order.
EXPORTS = {
    table: Table(name, {"line_id": "bigint", **table.columns})
    for table, name in zip(
        STAR_TABLES, ("raw_user", "raw_title", "raw_device", "raw_date", "raw_view")
    )
}

# Malformed records from a text export. line_id is null if it could not be parsed either.
DAMAGED_RECORDS = Table(
    "damaged_records",
    {
        "line_id": "bigint",
        "table_name": "string",
        "file": "string",
        "raw_text": "string",
    },
)

# "Add a view" form submissions, holding raw user input. A submission without a user_id is a signup.
SUBMISSIONS = Table(
    "submissions",
    {
        "submission_id": "bigint",
        "submitted_at": "timestamp_ntz",
        "user_id": "bigint",
        "user_name": "string",
        "age": "string",
        "country": "string",
        "plan": "string",
        "title_id": "bigint",
        "device_id": "bigint",
        "minutes_watched": "string",
        "completed": "string",
        "rating": "string",
    },
)

# Progress events reported by the player when playback stops.
WATCH_PROGRESS = Table(
    "watch_progress",
    {
        "progress_id": "bigint",
        "reported_at": "timestamp_ntz",
        "user_id": "bigint",
        "title_id": "bigint",
        "device_id": "bigint",
        "watched_fraction": "double",
    },
)

# A view counts as completed when the watched fraction exceeds this threshold.
COMPLETION_THRESHOLD = 0.9
