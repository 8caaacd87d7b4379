"""Append playback progress reports to the stored star schema as views, exactly once per report."""

from pyspark.sql import DataFrame

from viewmart.ingest.calendar import build_missing_days
from viewmart.ingest.keys import assign_keys
from viewmart.ingest.progress import validate_reports
from viewmart.model import DIM_DATE, FACT_VIEW, WATCH_PROGRESS
from viewmart.operators.combine import run_concurrently
from viewmart.plans.append import AppendResult, commit_views, get_unprocessed_rows
from viewmart.quality.screening import FAILED, PASSED
from viewmart.sources.scratch import scratch_scope
from viewmart.sources.store import REPORTED_VIEW, StarStore


def append_playback(store: StarStore, progress: DataFrame) -> AppendResult:
    """Append an unrated view for each report with valid foreign keys and a valid fraction, and quarantine the rest.

    View ids follow report order, and missing dates are added. Already processed reports are skipped. The store
    tracks reports separately from form submissions because their ids may overlap.
    """
    with scratch_scope(store.spark):
        star, batch = store.open(), store.begin_append()
        input_df, probe = get_unprocessed_rows(
            store, progress, WATCH_PROGRESS, REPORTED_VIEW
        )
        validated = validate_reports(input_df, star, probe=probe)
        # Accepted reports have no failed rules, so they sort first and get consecutive ids.
        reports = assign_keys(
            validated,
            batch.state.highest_id(FACT_VIEW),
            "view_id",
            ["failed_rules", "progress_id"],
        )
        if reports.isEmpty():
            return AppendResult(0, 0, batch.state.row_count(FACT_VIEW))
        views = reports.filter(PASSED)
        new_dates = build_missing_days(
            star.dim_date, views, batch.state.highest_id(DIM_DATE)
        )
        writes = [
            lambda: batch.write(DIM_DATE, new_dates),
            lambda: batch.quarantine(WATCH_PROGRESS, reports.filter(FAILED)),
        ]
        _, rejected_count = run_concurrently(store.spark, writes)
        return commit_views(batch, REPORTED_VIEW, views, rejected_count)
