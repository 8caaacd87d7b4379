"""Streams of "add a view" forms: ingesting them, and watching their quality."""

from pyspark.sql import DataFrame

from viewmart.functions.expressions import named_columns
from viewmart.functions.measures import sum_expressions
from viewmart.ingest.forms import check_forms
from viewmart.live.table import LiveTable, start_stream
from viewmart.model import SUBMISSIONS, Table
from viewmart.plans.append import append_views
from viewmart.plans.publish import refresh_dashboard
from viewmart.sources.store import StarStore


def ingest_stream(
    submissions: DataFrame,
    store: StarStore,
    checkpoint: str,
    dashboard_folder: str,
    every: str | None = None,
    compact_after: int = 32,
):
    """Append each micro-batch of forms to the stored star and republish the dashboard.

    The star recognises forms that it has handled, so the stream needs no state, and not even a lost
    checkpoint can double a view. Every ``compact_after`` batches are merged, which keeps the files few.
    """

    def ingest(batch: DataFrame, _number: int) -> None:
        append_views(store, batch)
        state = store.state()
        if state.batch - state.settled[-1] >= compact_after:
            # Readers have had a whole cycle to finish with the batches that the last compaction replaced.
            store.remove_own_replaced()
            store.compact()
        refresh_dashboard(store, dashboard_folder)

    return start_stream(submissions, ingest, checkpoint, every)


class RejectMonitor(LiveTable):
    """How many of each day's forms fail each field."""

    feed = SUBMISSIONS
    stored = Table(
        "form_outcomes",
        {"full_date": "date", "failed_rules": "string", "forms": "bigint"},
    )
    combine = sum_expressions("forms")
    once_by = {"submission_id": "bigint"}

    def updates(self, feed: DataFrame) -> DataFrame:
        return feed.selectExpr("*", "CAST(submitted_at AS DATE) AS day")

    def changes(self, batch: DataFrame) -> DataFrame:
        return check_forms(batch, self.star).selectExpr(
            "full_date", "failed_rules", "1 AS forms"
        )

    def read(self) -> DataFrame:
        outcomes = self.table.read().selectExpr(
            "*", "sum(forms) OVER (PARTITION BY full_date) AS all_forms"
        )
        fields = outcomes.filter("failed_rules != ''").selectExpr(
            "*", "explode(split(failed_rules, ',')) AS field_name"
        )
        failures = fields.groupBy("full_date", "field_name", "all_forms").agg(
            *named_columns(failures="sum(forms)")
        )
        return failures.selectExpr(
            "full_date",
            "field_name",
            "failures",
            "failures / all_forms AS failure_share",
        )
