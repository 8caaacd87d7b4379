"""Append "add a view" form submissions to the stored star schema exactly once.

The store tracks every accepted and rejected submission, so appends are idempotent. Replayed batches,
overlapping batches and restarts after a failure need no state tracking by the caller.
"""

import logging
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmart.functions.expressions import array_literal, literal, named_columns
from viewmart.ingest.calendar import build_missing_days
from viewmart.ingest.forms import check_forms
from viewmart.ingest.keys import assign_keys
from viewmart.model import DIM_DATE, DIM_USER, FACT_VIEW, SUBMISSIONS, Table
from viewmart.operators.combine import run_concurrently, union_all
from viewmart.operators.skew import SkewProbe, lookup_join, get_shuffle_partitions
from viewmart.quality.screening import FAILED, PASSED
from viewmart.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from viewmart.sources.store import SUBMITTED_VIEW, Batch, StarStore

_log = logging.getLogger(__name__)

_NEW_ACCOUNT = f"is_signup AND {PASSED}"
# New accounts only affect signups and failed forms. All other forms already passed with an existing user.
_AWAITS_ACCOUNTS = f"(is_signup OR {FAILED})"


@dataclass(frozen=True)
class AppendResult:
    accepted: int
    rejected: int
    total_views: int

    def __str__(self) -> str:
        return f"accepted {self.accepted}, rejected {self.rejected}, {self.total_views} views stored"


class PendingAppend:
    """A batch of validated forms, with ids assigned to new users, that has not been committed yet.

    Nothing is visible until ``finish`` commits. Dimensions are written before facts, so even a
    tool that reads the raw files never sees a view with a missing user or date.
    """

    def __init__(self, store: StarStore, submissions: DataFrame | None = None):
        """Validate ``submissions``. If omitted, reprocess the quarantine and replace it with the forms that still fail."""
        self._star = store.open()
        self._batch = store.begin_append()
        if submissions is None:
            input_df = probe = store.quarantined(SUBMISSIONS).drop("failed_rules")
            self._batch.state.retried[SUBMISSIONS.name] = self._batch.state.batch
        else:
            input_df, probe = get_unprocessed_rows(
                store, submissions, SUBMISSIONS, SUBMITTED_VIEW
            )
        validated = check_forms(input_df, self._star, probe=probe)
        validated, metrics = materialize_with_metrics(
            validated, forms="count(*)", waiting=f"count_if({_AWAITS_ACCOUNTS})"
        )
        self.is_empty = not metrics["forms"]
        self._signups = resolved = validated.limit(0)
        if metrics["waiting"]:
            unresolved = materialize(validated.filter(_AWAITS_ACCOUNTS))
            signups_first = [F.expr(f"NOT ({_NEW_ACCOUNT})"), "submission_id"]
            forms = assign_keys(
                unresolved,
                self._batch.state.highest_id(DIM_USER),
                "account_id",
                signups_first,
            )
            forms = forms.withColumn("user_id", F.expr("coalesce(user_id, account_id)"))
            self._signups = forms.filter(_NEW_ACCOUNT)
            resolved = _accept_registered_users(forms, self._signups).select(
                validated.columns
            )
        self._forms = validated.filter(f"NOT {_AWAITS_ACCOUNTS}").unionByName(resolved)
        self._refused = resolved.filter(FAILED)
        self._rejected, self._views = 0, None

    @property
    def verdicts(self) -> DataFrame:
        return self._forms.select("submission_id", "failed_rules")

    def write_dimensions(self) -> None:
        """Write new users and dates, quarantine rejected forms, and assign view ids."""
        batch = self._batch
        accepted = self._forms.filter(PASSED)
        views = accepted.drop("original", "user_name", "age", "country", "plan")

        def assign_ids_and_write_dates() -> DataFrame:
            keyed_views = assign_keys(
                views, batch.state.highest_id(FACT_VIEW), "view_id", ["submission_id"]
            )
            batch.write(
                DIM_DATE,
                build_missing_days(
                    self._star.dim_date, keyed_views, batch.state.highest_id(DIM_DATE)
                ),
            )
            return keyed_views

        tasks = [
            lambda: batch.write(
                DIM_USER, self._signups.withColumnRenamed("full_date", "signup_date")
            ),
            lambda: batch.quarantine(
                SUBMISSIONS, self._refused.select("original.*", "failed_rules")
            ),
            assign_ids_and_write_dates,
        ]
        _, self._rejected, self._views = run_concurrently(
            self._forms.sparkSession, tasks
        )

    def finish(self) -> AppendResult:
        """Write the views and commit the batch."""
        return commit_views(self._batch, SUBMITTED_VIEW, self._views, self._rejected)


def append_views(store: StarStore, submissions: DataFrame) -> AppendResult:
    """Validate forms, register signups, add missing dates and append the views in a single batch.

    New view and user ids follow submission order. Rejected forms are quarantined and add no rows to the star schema.
    A form may reference an account registered by an earlier form, even in the same batch, so the result does not
    depend on batch boundaries.
    """
    with scratch_scope(store.spark):
        pending = PendingAppend(store, submissions)
        if pending.is_empty:
            result = AppendResult(0, 0, store.state().row_count(FACT_VIEW))
        else:
            pending.write_dimensions()
            result = pending.finish()
    _log.info("%s: %s", store.folder, result)
    return result


def retry_rejected(store: StarStore) -> AppendResult:
    """Revalidate quarantined forms, e.g. after late-arriving catalogue data, and append those that now pass.

    Recovered forms count as accepted. The rest stay in quarantine with updated failure reasons.
    The retry is one atomic commit, so an interrupted run changes nothing. If no outcome changes, nothing is written.
    """
    with scratch_scope(store.spark):
        quarantined = store.quarantined(SUBMISSIONS)
        pending = PendingAppend(store)
        if pending.verdicts.join(
            quarantined, pending.verdicts.columns, "left_anti"
        ).isEmpty():
            return AppendResult(
                0, quarantined.count(), store.state().row_count(FACT_VIEW)
            )
        pending.write_dimensions()
        return pending.finish()


def split_by_month(submissions: DataFrame) -> list[DataFrame]:
    """Split submissions into one DataFrame per non-empty calendar month, oldest first."""
    months = (
        submissions.selectExpr("trunc(CAST(submitted_at AS DATE), 'MM')")
        .distinct()
        .collect()
    )
    return [
        submissions.filter(
            f"submitted_at >= {literal(month)} AND submitted_at < add_months({literal(month)}, 1)"
        )
        for (month,) in sorted(months)
    ]


def split_into_batches(submissions: DataFrame, count: int) -> list[DataFrame]:
    """Split submissions into ``count`` roughly equal batches by ascending id range."""
    quantiles = array_literal(i / count for i in range(1, count))
    bounds = submissions.selectExpr(
        f"percentile_approx(submission_id, {quantiles})"
    ).first()[0] or [0] * (count - 1)
    predicates = ["true", *(f"submission_id > {bound}" for bound in bounds), "false"]
    return [
        submissions.filter(f"{start} AND NOT {end}")
        for start, end in pairwise(predicates)
    ]


def backfill(store: StarStore, submissions: DataFrame) -> list[AppendResult]:
    """Append a backlog in monthly batches, so a failure loses at most one batch. Rerun to resume."""
    return [append_views(store, month) for month in split_by_month(submissions)]


def get_unprocessed_rows(
    store: StarStore, rows: DataFrame, feed: Table, views: Table
) -> tuple[DataFrame, SkewProbe]:
    """Return the deduplicated feed rows that no earlier batch has processed, and a probe for detecting key skew.

    Files outside the input's id range are skipped. For a fully replayed batch, only the id column is read.
    """
    deduplicated = rows.dropDuplicates([feed.key])
    state = store.state()
    if state.batch == state.initial_batch:
        return deduplicated, SkewProbe(rows)
    min_id, max_id, count = rows.selectExpr(
        f"min({feed.key})", f"max({feed.key})", "count(*)"
    ).first()
    processed = (
        store.rows_added(views, after_batch=state.initial_batch),
        store.quarantined(feed),
    )
    processed_ids = union_all(df.select(feed.key) for df in processed)
    ids_in_range = processed_ids.filter(
        f"{feed.key} BETWEEN {literal(min_id)} AND {literal(max_id)}"
    )
    if ids_in_range.isEmpty():
        return deduplicated, SkewProbe(rows, count)
    # Repartition explicitly: ids compress so well that Spark would otherwise coalesce too many into one task.
    repartitioned_ids = ids_in_range.repartition(get_shuffle_partitions(rows), feed.key)
    if rows.select(feed.key).join(repartitioned_ids, feed.key, "left_anti").isEmpty():
        return rows.limit(0), SkewProbe(rows.limit(0), 0)
    return deduplicated.join(ids_in_range, feed.key, "left_anti"), SkewProbe(
        rows, count
    )


def commit_views(
    batch: Batch, table: Table, views: DataFrame, rejected_count: int
) -> AppendResult:
    """Look up date ids, write the views and commit. Every ``full_date`` must exist in the batch's date dimension."""
    date_ids = (
        batch.read(DIM_DATE)
        .groupBy("full_date")
        .agg(*named_columns(date_id="min(date_id)"))
    )
    accepted_count = batch.write(
        table, lookup_join(views, date_ids, "full_date", spread_by="view_id")
    )
    batch.commit()
    return AppendResult(
        accepted_count, rejected_count, batch.state.row_count(FACT_VIEW)
    )


def _accept_registered_users(forms: DataFrame, signups: DataFrame) -> DataFrame:
    """Clear the ``user_id`` rule failure on forms that reference an account registered by an earlier form."""
    accounts = signups.selectExpr("user_id", "submission_id AS registered_by")
    joined = lookup_join(forms, accounts, "user_id", "left", spread_by="submission_id")
    other_failures = (
        "array_join(array_remove(split(failed_rules, ','), 'user_id'), ',')"
    )
    return joined.withColumn(
        "failed_rules",
        F.expr(f"if(registered_by < submission_id, {other_failures}, failed_rules)"),
    )
