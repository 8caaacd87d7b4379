"""Match forms to playback reports to detect views recorded by both sources before they are appended."""

from pyspark.sql import DataFrame

from viewmart.operators.as_of import TimestampedTable, as_of_join

_JOIN_KEYS = ["user_id", "title_id"]


def match_forms_to_playback(submissions: DataFrame, progress: DataFrame) -> DataFrame:
    """As-of join each form, valid or not, to the latest report for its user and title at or before submission.

    Timestamp ties are broken by the highest ``progress_id``. ``lag_seconds`` is the time from report to submission,
    rounded down. Forms with no match or a null join key get nulls. Duplicate records are counted once.
    """
    forms = submissions.select("submission_id", "submitted_at", *_JOIN_KEYS).distinct()
    reports = progress.select(
        "progress_id", "reported_at", "watched_fraction", *_JOIN_KEYS
    )
    joined_df = as_of_join(
        TimestampedTable(forms, "submitted_at", "submission_id"),
        TimestampedTable(reports, "reported_at", "progress_id"),
        _JOIN_KEYS,
        probe=submissions.select(_JOIN_KEYS).union(progress.select(_JOIN_KEYS)),
    )
    lag_expr = "CAST(submitted_at - match.reported_at AS BIGINT) AS lag_seconds"
    return joined_df.selectExpr(
        "submission_id",
        "match.progress_id",
        "match.reported_at",
        "match.watched_fraction",
        lag_expr,
    )
