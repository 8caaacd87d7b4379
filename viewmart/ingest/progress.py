"""Derive fact table measures from the watched fractions in playback reports."""

from pyspark.sql import Column, DataFrame

from viewmart.functions.expressions import literal, named_columns, concat_matching_names
from viewmart.ingest.forms import build_dimension_lookups
from viewmart.model import COMPLETION_THRESHOLD
from viewmart.operators.skew import SkewProbe, lookup_join, lookup_join_many
from viewmart.star import Star

VALID_FRACTION = "watched_fraction BETWEEN 0 AND 1"
MINUTES_PLAYED = "greatest(floor(duration_min * watched_fraction), 1)"


def derive_watch_measures(
    progress: DataFrame, dim_title: DataFrame, threshold: float = COMPLETION_THRESHOLD
) -> DataFrame:
    """Derive minutes watched (at least 1) and a completion flag for each report with a known title and valid fraction.

    Completion is based on the watched fraction, not the rounded minutes.
    """
    valid_df = progress.filter(VALID_FRACTION).dropDuplicates(["progress_id"])
    durations = dim_title.select("title_id", "duration_min")
    reports = lookup_join(
        valid_df, durations, "title_id", spread_by="progress_id", probe=progress
    )
    return reports.select("progress_id", "title_id", *_watch_measure_columns(threshold))


def validate_reports(
    reports: DataFrame, star: Star, probe: DataFrame | SkewProbe | None = None
) -> DataFrame:
    """Add ``full_date`` and the view measures, listing null, unmatched or out-of-range fields in ``failed_rules``.

    See ``lookup_join`` for ``probe``.
    """
    failure_conditions = {
        f"{entity}_id": f"has_{entity} IS NULL"
        for entity in ("user", "title", "device")
    }
    failure_conditions["watched_fraction"] = f"({VALID_FRACTION}) IS NOT TRUE"
    joined_df = lookup_join_many(
        reports,
        build_dimension_lookups(star),
        "left",
        spread_by="progress_id",
        probe=probe,
    )
    derived_cols = named_columns(
        full_date="CAST(reported_at AS DATE)",
        rating="CAST(NULL AS INT)",
        failed_rules=concat_matching_names(failure_conditions),
    )
    return joined_df.select(
        *reports.columns, *derived_cols, *_watch_measure_columns(COMPLETION_THRESHOLD)
    )


def _watch_measure_columns(threshold: float) -> list[Column]:
    return named_columns(
        minutes_watched=f"CAST(if({VALID_FRACTION}, {MINUTES_PLAYED}, NULL) AS INT)",
        completed=f"if(watched_fraction > {literal(float(threshold))}, 1, 0)",
    )
