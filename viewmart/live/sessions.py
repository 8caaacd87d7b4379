"""Streaming sessionization of watch progress reports."""

from pyspark.sql import DataFrame

from viewmart.functions.dates import hour_start
from viewmart.functions.expressions import named_columns
from viewmart.functions.measures import sum_expressions
from viewmart.live.playback import REPORT_DAY
from viewmart.live.table import LiveTable, day_partition_filter
from viewmart.model import WATCH_PROGRESS, Table
from viewmart.operators.skew import lookup_join
from viewmart.sources.scratch import materialize

_SESSION_GAP = "INTERVAL 60 MINUTES"
_NEAR_MIDNIGHT = "(hour(session_start) = 0 OR hour(session_end) = 23)"
_SESSION_KEY = ("user_id", "session_start", "session_end")
_SESSION_BOUNDS = {
    "session_start": "min(session_start)",
    "session_end": "max(session_end)",
}


class ViewingSessions(LiveTable):
    """Per-user sessions in which consecutive reports are at most an hour apart.

    Spark's session windows close at a watermark, but here an arbitrarily late report can still merge two
    sessions. The table therefore stores one row per title and session segment (the part of a session within one
    day). Each batch retracts the stored segments for its users and days using negative counts, then writes the
    merged segments. Segments on either side of midnight are merged at read time.
    """

    feed = WATCH_PROGRESS
    stored = Table(
        "session_titles",
        {
            "day": "date",
            "user_id": "bigint",
            "session_start": "timestamp_ntz",
            "session_end": "timestamp_ntz",
            "title_id": "bigint",
            "report_count": "bigint",
        },
    )
    combine = sum_expressions("report_count")
    keep = "report_count != 0"
    once_by = {"progress_id": "bigint"}

    def updates(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.filter("user_id IS NOT NULL")
            .drop("device_id", "watched_fraction")
            .selectExpr("*", REPORT_DAY)
        )

    def changes(self, batch_df: DataFrame) -> DataFrame:
        new_df = batch_df.groupBy(
            "day", "user_id", *named_columns(hour="hour(reported_at)"), "title_id"
        ).agg(
            *named_columns(
                session_start="min(reported_at)",
                session_end="max(reported_at)",
                report_count="count(*)",
            )
        )
        stored_df = self._stored_parts(batch_df).selectExpr("*", "true AS is_stored")
        segments_df = materialize(
            new_df.drop("hour").unionByName(stored_df, allowMissingColumns=True)
        )
        retractions_df = segments_df.filter("is_stored").withColumn(
            "report_count", -segments_df.report_count
        )
        return _merge_sessions(segments_df, "user_id", "day").unionByName(
            retractions_df
        )

    def read(self) -> DataFrame:
        segments_df = self.table.read()
        sessions_df = _merge_sessions(
            segments_df.filter(_NEAR_MIDNIGHT), "user_id"
        ).unionByName(segments_df.filter(f"NOT {_NEAR_MIDNIGHT}"))
        count_exprs = named_columns(
            report_count="sum(report_count)", title_count="count(DISTINCT title_id)"
        )
        return sessions_df.groupBy(*_SESSION_KEY).agg(*count_exprs)

    def _stored_parts(self, batch_df: DataFrame) -> DataFrame:
        stored_df = self.table.read().filter(day_partition_filter(batch_df))
        keys_df = batch_df.select("day", "user_id").distinct()
        return lookup_join(
            stored_df,
            keys_df,
            ["day", "user_id"],
            "left_semi",
            spread_by="title_id, session_start",
        )


def _merge_sessions(segments_df: DataFrame, *partition_cols: str) -> DataFrame:
    """Replace each segment's start and end with those of the session it belongs to.

    Segments that start in the same clock hour always share a session, so the window runs over hourly aggregates
    rather than individual reports. This keeps window partitions small even for a player that reports continuously.
    """
    segments_df = segments_df.selectExpr("*", f"{hour_start('session_start')} AS hour")
    partition_clause = f"PARTITION BY {', '.join(partition_cols)}"
    window_spec = f"{partition_clause} ORDER BY hour"
    previous_end = f"max(session_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    bound_exprs = {
        name: f"{expr} OVER ({partition_clause}, sitting)"
        for name, expr in _SESSION_BOUNDS.items()
    }
    bounds_df = (
        segments_df.groupBy(*partition_cols, "hour")
        .agg(*named_columns(**_SESSION_BOUNDS))
        .selectExpr(
            "*", f"session_start > {previous_end} + {_SESSION_GAP} AS follows_gap"
        )
        .selectExpr("*", f"count_if(follows_gap) OVER ({window_spec}) AS sitting")
        .select("user_id", "hour", *named_columns(**bound_exprs))
    )
    return lookup_join(
        segments_df.drop(*_SESSION_BOUNDS),
        bounds_df,
        ["user_id", "hour"],
        spread_by="title_id",
    ).drop("hour")
