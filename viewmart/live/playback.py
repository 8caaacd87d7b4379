"""Live tables built from playback progress reports, which may arrive late or be duplicated."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmart.functions.dates import hour_start
from viewmart.functions.expressions import literal, named_columns
from viewmart.functions.measures import sum_expressions
from viewmart.ingest.progress import VALID_FRACTION
from viewmart.live.table import LiveTable
from viewmart.model import COMPLETION_THRESHOLD, WATCH_PROGRESS, Table
from viewmart.operators.ordering import top_per_group
from viewmart.operators.skew import lookup_join

REPORT_DAY = "CAST(reported_at AS DATE) AS day"

_IS_COMPLETED = f"watched_fraction > {literal(COMPLETION_THRESHOLD)}"


class HourlyAudience(LiveTable):
    """Counts of reports, exact distinct viewers and completions per hour and device type."""

    feed = WATCH_PROGRESS
    combine = sum_expressions("report_count", "viewers", "completed_count")
    stored = Table(
        "hourly_audience",
        {
            "hour_start": "timestamp_ntz",
            "device_type": "string",
            **dict.fromkeys(combine, "bigint"),
        },
    )
    once_by = {
        "hour_start": "timestamp_ntz",
        "device_type": "string",
        "is_report": "boolean",
        "id": "bigint",
    }

    def updates(self, source_df: DataFrame) -> DataFrame:
        return source_df.selectExpr("*", REPORT_DAY)

    def sightings(self, batch_df: DataFrame) -> DataFrame:
        """Unpivot each report into a report row and a viewer row so they can be deduplicated separately."""
        devices = self.star.dim_device.select("device_id", "device_type")
        unpivoted_df = lookup_join(
            batch_df, devices, "device_id", spread_by="progress_id"
        ).selectExpr(
            "day",
            f"{hour_start('reported_at')} AS hour_start",
            "device_type",
            f"{_IS_COMPLETED} AND {VALID_FRACTION} AS finished",
            "stack(2, true, progress_id, false, user_id) AS (is_report, id)",
        )
        return unpivoted_df.filter("id IS NOT NULL")

    def changes(self, batch_df: DataFrame) -> DataFrame:
        count_cols = named_columns(
            report_count="int(is_report)",
            viewers="int(NOT is_report)",
            completed_count="if(is_report AND finished, 1, 0)",
        )
        return batch_df.select("hour_start", "device_type", *count_cols)

    def read(self) -> DataFrame:
        return self.table.read()


class TrendingTitles(LiveTable):
    """The most played known titles over a sliding 7-day window, computed from stored daily counts per title."""

    feed = WATCH_PROGRESS
    stored = Table(
        "daily_plays", {"day": "date", "title_id": "bigint", "report_count": "bigint"}
    )
    combine = sum_expressions("report_count")
    once_by = {"progress_id": "bigint"}
    chart_length = 8

    def updates(self, source_df: DataFrame) -> DataFrame:
        return source_df.filter("title_id IS NOT NULL").selectExpr(
            REPORT_DAY, "progress_id", "title_id"
        )

    def changes(self, batch_df: DataFrame) -> DataFrame:
        counts = batch_df.groupBy("day", "title_id").agg(
            *named_columns(report_count="count(*)")
        )
        return counts.join(self.star.dim_title, "title_id", "left_semi")

    def read(self, end_date: date | None = None) -> DataFrame:
        """Return the top titles for each window. If ``end_date`` is given, read only the window ending on that date."""
        plays = self.table.read_parts()
        window_ends = "sequence(day, day + 6)"
        if end_date:
            end_literal = literal(end_date)
            plays = plays.filter(f"day BETWEEN {end_literal} - 6 AND {end_literal}")
            window_ends = f"array({end_literal})"
        grouped = plays.selectExpr("*", f"explode({window_ends}) AS last_day").groupBy(
            "last_day", "title_id"
        )
        order_by = [F.desc("report_count"), "title_id"]
        top_titles = top_per_group(
            grouped.agg(*named_columns(**self.combine)),
            ["last_day"],
            order_by,
            self.chart_length,
        )
        return top_titles.select("last_day", "position", "title_id", "report_count")


class ContinueWatching(LiveTable):
    """The latest playback progress for each user's unfinished titles.

    The upsert keeps the latest report per user and title. Completed titles are retained in storage so that a
    late or duplicate older report cannot mark them as unfinished again.
    """

    feed = WATCH_PROGRESS
    stored = Table(
        "current_progress",
        {
            "user_id": "bigint",
            "title_id": "bigint",
            "report": "struct<reported_at: timestamp_ntz, progress_id: bigint, watched_fraction: double>",
        },
    )
    combine = {"report": "max(report)"}

    def updates(self, source_df: DataFrame) -> DataFrame:
        valid_df = source_df.filter(
            f"user_id IS NOT NULL AND title_id IS NOT NULL AND {VALID_FRACTION}"
        )
        return valid_df.selectExpr(
            "user_id",
            "title_id",
            "struct(reported_at, progress_id, watched_fraction) AS report",
        )

    def read(self) -> DataFrame:
        latest_progress = self.table.read().select(
            "user_id",
            "title_id",
            "report.progress_id",
            "report.reported_at",
            "report.watched_fraction",
        )
        return latest_progress.filter(f"NOT {_IS_COMPLETED}")
