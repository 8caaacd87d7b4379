"""Playback concurrency metrics for capacity planning."""

from pyspark.sql import DataFrame

from viewmart.functions.expressions import named_columns
from viewmart.ingest.progress import MINUTES_PLAYED, VALID_FRACTION
from viewmart.operators.ordering import running_totals
from viewmart.operators.skew import lookup_join


def peak_concurrency(progress: DataFrame, dim_title: DataFrame) -> DataFrame:
    """Return the peak number of concurrent playbacks and when it was first reached, for each day with playback.

    A playback is a half-open interval that lasts its watched minutes and ends at ``reported_at``. Start and end
    events are netted per timestamp and accumulated with a distributed running total (a sweep line). A zero-change
    event is added at each midnight that a playback crosses, so it also counts toward the next day.
    """
    valid_progress = (
        progress.filter(VALID_FRACTION)
        .drop("user_id", "device_id")
        .dropDuplicates(["progress_id"])
    )
    durations = dim_title.select("title_id", "duration_min")
    playbacks = lookup_join(
        valid_progress, durations, "title_id", spread_by="progress_id", probe=progress
    ).select(
        *named_columns(
            stop="reported_at",
            start=f"stop - make_dt_interval(0, 0, CAST({MINUTES_PLAYED} AS INT))",
            days="sequence(CAST(start AS DATE), CAST(stop AS DATE))",
        )
    )
    midnights = "transform(slice(days, 2, size(days)), day -> struct(CAST(day AS TIMESTAMP_NTZ) AS at, 0 AS change))"
    endpoints = (
        "array(struct(start AS at, 1 AS change), struct(stop AS at, -1 AS change))"
    )
    deltas = (
        playbacks.selectExpr(f"inline(concat({endpoints}, {midnights}))")
        .groupBy("at")
        .agg(*named_columns(net="sum(change)"))
    )
    concurrency = running_totals(deltas, ["at"], {"running": "net"}).filter(
        "running > 0"
    )
    by_day = concurrency.groupBy(*named_columns(full_date="CAST(at AS DATE)"))
    return by_day.agg(
        *named_columns(
            peak_playbacks="max(running)", peak_at="min(struct(-running, at)).at"
        )
    )
