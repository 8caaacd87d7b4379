"""Run individual ingest steps on the tables in a folder. Steps that write use a scratch copy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmart.ingest import calendar, forms, keys, matching, progress
from viewmart.model import (
    DIM_DATE,
    DIM_USER,
    EXPORTS,
    FACT_VIEW,
    SUBMISSIONS,
    WATCH_PROGRESS,
)
from viewmart.sources.store import open_star, create_scratch_copy
from viewmart.sources.tables import read_table


def build_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Build a date dimension for the period after the latest stored date."""
    return calendar.build_next_period(open_star(spark, folder).dim_date)


def extend_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Append missing submission dates to the date dimension and return the updated table."""
    store = create_scratch_copy(spark, folder, [DIM_DATE])
    dates = read_table(spark, folder, SUBMISSIONS).selectExpr(
        "CAST(submitted_at AS DATE) AS full_date"
    )
    batch = store.begin_append()
    batch.write(
        DIM_DATE,
        calendar.build_missing_days(
            store.open().dim_date, dates, batch.state.highest_id(DIM_DATE)
        ),
    )
    batch.commit()
    return store.open().dim_date


def assign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each exported view a new id above the current maximum, ordered by date id and line id."""
    export_df = read_table(spark, folder, EXPORTS[FACT_VIEW]).select(
        "line_id", "date_id"
    )
    max_view_id = keys.get_max_key(open_star(spark, folder).fact_view, "view_id")
    return keys.assign_keys(
        export_df, max_view_id, "view_id", [F.asc_nulls_last("date_id"), "line_id"]
    ).drop("date_id")


def register_users(spark: SparkSession, folder: str) -> DataFrame:
    """Append a user for each valid signup and return the new rows with their submission ids."""
    store = create_scratch_copy(spark, folder, [DIM_USER])
    submissions = read_table(spark, folder, SUBMISSIONS)
    user_table = DIM_USER.plus(submission_id="bigint")
    batch = store.begin_append()
    batch.write(
        user_table, forms.register_users(submissions, batch.state.highest_id(DIM_USER))
    )
    batch.commit()
    return store.rows_added(user_table, after_batch=0).select(
        "submission_id", *DIM_USER.columns
    )


def clean_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Cast each form's answers and list the fields that fail validation."""
    return forms.clean_submissions(read_table(spark, folder, SUBMISSIONS))


def resolve_references(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each form's user, title and device exist, and look up the title duration."""
    return forms.resolve_references(
        read_table(spark, folder, SUBMISSIONS), open_star(spark, folder)
    )


def derive_watch_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Derive minutes watched and a completion flag for each playback report."""
    return progress.derive_watch_measures(
        read_table(spark, folder, WATCH_PROGRESS), open_star(spark, folder).dim_title
    )


def match_forms_to_playback(spark: SparkSession, folder: str) -> DataFrame:
    """Join each form to the latest playback report for its user and title as of submission time."""
    source_dfs = (
        read_table(spark, folder, table) for table in (SUBMISSIONS, WATCH_PROGRESS)
    )
    return matching.match_forms_to_playback(*source_dfs)
