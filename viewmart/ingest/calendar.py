"""Row generation for the date dimension."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from viewmart.functions.dates import calendar_fields
from viewmart.functions.expressions import literal, named_columns

# Start date of the initial calendar, and the length of a planning period in days.
FIRST_DAY = date(2026, 1, 1)
PERIOD_DAYS = 197


def build_calendar(
    spark: SparkSession, start_date: date = FIRST_DAY, num_days: int = PERIOD_DAYS
) -> DataFrame:
    """Build a date dimension of consecutive days, with ids starting at 1."""
    date_expr = f"date_add({literal(start_date)}, CAST(id AS INT))"
    return _with_calendar_fields(
        spark.range(num_days).select(
            *named_columns(date_id="id + 1", full_date=date_expr)
        )
    )


def build_next_period(dim_date: DataFrame, num_days: int = PERIOD_DAYS) -> DataFrame:
    """Build a standalone date dimension starting the day after ``dim_date`` ends."""
    max_date = dim_date.selectExpr("max(full_date)").first()[0]
    return build_calendar(
        dim_date.sparkSession,
        max_date + timedelta(days=1) if max_date else FIRST_DAY,
        num_days,
    )


def build_missing_days(
    dim_date: DataFrame, dates: DataFrame, highest_id: int
) -> DataFrame:
    """Build a row for each ``full_date`` in ``dates`` that is missing from ``dim_date``, assigning ids in date order.

    Gaps between dates are not filled. There are few enough distinct dates for a single-partition window.
    """
    missing_dates = (
        dates.select("full_date").distinct().join(dim_date, "full_date", "left_anti")
    )
    date_id = f"{highest_id}L + row_number() OVER (ORDER BY full_date)"
    return _with_calendar_fields(
        missing_dates.select(*named_columns(date_id=date_id), "full_date")
    )


def _with_calendar_fields(dates: DataFrame) -> DataFrame:
    return dates.select(
        "date_id", "full_date", *named_columns(**calendar_fields("full_date"))
    )
