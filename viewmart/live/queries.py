"""One-off runs of the streaming jobs. Each streams a table from a folder into scratch storage until all available
data is processed, then returns the stored result. The command line runs the same jobs with persistent output.
"""

from pyspark.sql import DataFrame, SparkSession

from viewmart.functions.expressions import named_columns
from viewmart.live import forms, playback, sessions, totals
from viewmart.live.table import LiveTable
from viewmart.model import DIM_USER, FACT_VIEW, SUBMISSIONS
from viewmart.sources.scratch import new_scratch_folder
from viewmart.sources.store import open_star, create_scratch_copy
from viewmart.sources.tables import read_table_stream


def ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream submissions into a copy of the star schema and return the views and users added per day."""
    store = create_scratch_copy(spark, folder)
    job_folder = new_scratch_folder(spark, "ingest")
    stream_df = read_table_stream(spark, folder, SUBMISSIONS)
    forms.ingest_stream(
        stream_df, store, f"{job_folder}/checkpoint", job_folder
    ).awaitTermination()
    views_df = (
        store.open()
        .with_views(store.rows_added(FACT_VIEW, after_batch=0))
        .summarize("full_date")
    )
    signups_df = (
        store.rows_added(DIM_USER, after_batch=0)
        .groupBy(*named_columns(full_date="signup_date"))
        .count()
    )
    daily_df = views_df.join(signups_df, "full_date", "left")
    return daily_df.selectExpr(
        "full_date", "view_count", "total_minutes", "coalesce(count, 0) AS new_users"
    )


def stream_dashboard_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the view stream overall and by genre, device, month and day type."""
    return _refresh_live_table(totals.DashboardTotals, spark, folder)


def stream_hourly_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Count reports and distinct viewers per hour and device type from the watch progress stream."""
    return _refresh_live_table(playback.HourlyAudience, spark, folder)


def stream_trending_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the eight most played titles over a seven-day sliding window from the watch progress stream."""
    return _refresh_live_table(playback.TrendingTitles, spark, folder)


def stream_continue_watching(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's unfinished titles and latest playback position from the watch progress stream."""
    return _refresh_live_table(playback.ContinueWatching, spark, folder)


def stream_viewing_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize the watch progress stream by user, splitting on more than an hour of inactivity."""
    return _refresh_live_table(sessions.ViewingSessions, spark, folder)


def stream_reject_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Count validation failures per day and field from the form submission stream."""
    return _refresh_live_table(forms.RejectMonitor, spark, folder)


def _refresh_live_table(
    table_cls: type[LiveTable], spark: SparkSession, folder: str
) -> DataFrame:
    live_table = table_cls(
        spark, new_scratch_folder(spark, "stream"), open_star(spark, folder)
    )
    live_table.follow(folder).awaitTermination()
    return live_table.read()
