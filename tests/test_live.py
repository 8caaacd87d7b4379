"""Tests that streaming jobs match their batch SQL regardless of micro-batch boundaries and restarts."""

from datetime import date, datetime
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import (
    make_sql_check,
    assert_matches_sql,
    fetch_rows,
    query_name,
    rows_of,
)
from tests.tables import (
    append_feed_file,
    form,
    create_df,
    generate_dirty_rows,
    signup_form,
)
from viewmart import open_star
from viewmart.live import forms, playback, queries, sessions, sql, totals
from viewmart.model import SUBMISSIONS, WATCH_PROGRESS
from viewmart.plans.append import append_views
from viewmart.plans.publish import read_dashboard
from viewmart.plans.sql import DASHBOARD_SNAPSHOT_SQL, RESUME_APPEND_SQL
from viewmart.quality.sql import AUDIT_STAR_SQL
from viewmart.reports.listings import table_row_counts
from viewmart.sources.files import Journal
from viewmart.sources.store import Batch, create_scratch_copy
from viewmart.sources.tables import empty_table, read_table_stream

LIVE_TABLE_CASES = [
    (queries.stream_dashboard_totals, totals.DashboardTotals, sql.DASHBOARD_TOTALS_SQL),
    (queries.stream_hourly_audience, playback.HourlyAudience, sql.HOURLY_AUDIENCE_SQL),
    (queries.stream_trending_titles, playback.TrendingTitles, sql.TRENDING_TITLES_SQL),
    (
        queries.stream_continue_watching,
        playback.ContinueWatching,
        sql.CONTINUE_WATCHING_SQL,
    ),
    (
        queries.stream_viewing_sessions,
        sessions.ViewingSessions,
        sql.VIEWING_SESSIONS_SQL,
    ),
    (queries.stream_reject_monitor, forms.RejectMonitor, sql.REJECT_MONITOR_SQL),
]
QUERY_CASES = [
    (queries.ingest_stream, sql.INGEST_STREAM_SQL),
    *((query, statement) for query, _, statement in LIVE_TABLE_CASES),
]


def fail_at_commit(monkeypatch, start_query, after: bool) -> None:
    """Run a streaming query and inject a failure just before or after its next batch commit."""
    original_record = Journal.record

    def failing_record(journal, entry):
        if after:
            original_record(journal, entry)
        raise OSError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(Journal, "record", failing_record)
        start_query().awaitTermination()


@pytest.mark.parametrize(("query", "statement"), QUERY_CASES, ids=query_name)
def test_matches_sql(on_every_input, query, statement):
    on_every_input(make_sql_check(query, statement))


@pytest.mark.parametrize(
    ("job", "statement"), [case[1:] for case in LIVE_TABLE_CASES], ids=query_name
)
def test_matches_sql_with_out_of_order_input_and_restarts(
    spark, rough_folder, tmp_path, monkeypatch, job, statement
):
    rows = generate_dirty_rows()[job.feed]
    live_table = job(spark, str(tmp_path / "job"), open_star(spark, rough_folder))

    def start_query():
        return live_table.start(
            read_table_stream(spark, str(tmp_path), job.feed, files_per_batch=1)
        )

    append_feed_file(tmp_path, job.feed, rows[0::3])
    fail_at_commit(monkeypatch, start_query, after=True)
    append_feed_file(tmp_path, job.feed, rows[1::3])
    fail_at_commit(monkeypatch, start_query, after=False)
    append_feed_file(tmp_path, job.feed, rows[2::3])
    start_query().awaitTermination()
    assert_matches_sql(live_table.read(), statement, rough_folder)


def test_ingest_recovers_from_failures_and_checkpoint_loss(
    spark, rough_folder, tmp_path, monkeypatch
):
    rows = generate_dirty_rows()[SUBMISSIONS]
    store = create_scratch_copy(spark, rough_folder)
    rows = sorted(rows, key=lambda row: row[0])
    store_folder = store.folder.removeprefix("file:")

    def start_query(checkpoint: str = "checkpoint"):
        stream_df = read_table_stream(spark, str(tmp_path), SUBMISSIONS)
        return forms.ingest_stream(
            stream_df, store, str(tmp_path / checkpoint), str(tmp_path)
        )

    append_feed_file(tmp_path, SUBMISSIONS, rows[: len(rows) // 2])
    fail_at_commit(monkeypatch, start_query, after=True)
    append_feed_file(tmp_path, SUBMISSIONS, rows[len(rows) // 3 :])
    fail_at_commit(monkeypatch, start_query, after=False)
    for checkpoint in ("checkpoint", "new checkpoint"):
        start_query(checkpoint).awaitTermination()

    expected_counts = {
        name: count_after
        for name, _, count_after in fetch_rows(rough_folder, RESUME_APPEND_SQL)
    }
    assert dict(rows_of(table_row_counts(store.open()))) == expected_counts
    assert (
        store.quarantined(SUBMISSIONS)
        .groupBy("submission_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    )
    assert sorted(fetch_rows(store_folder, AUDIT_STAR_SQL)) == sorted(
        fetch_rows(rough_folder, AUDIT_STAR_SQL)
    )
    assert_matches_sql(
        read_dashboard(spark, str(tmp_path)), DASHBOARD_SNAPSHOT_SQL, store_folder
    )


@pytest.fixture
def play(spark, tmp_path):
    """Provide a helper that streams (time, title, fraction) events for user 1 to a live table and returns its rows."""
    event_ids = count()

    def send_events(live_table, *events):
        rows = [
            (next(event_ids), datetime.fromisoformat(time), 1, title, 1, fraction)
            for time, title, fraction in events
        ]
        append_feed_file(tmp_path, WATCH_PROGRESS, rows)
        live_table.start(
            read_table_stream(spark, str(tmp_path), WATCH_PROGRESS)
        ).awaitTermination()
        return sorted(rows_of(live_table.read()))

    return send_events


def test_late_event_merges_two_sessions(spark, hand_star, tmp_path, play):
    live_table = sessions.ViewingSessions(spark, str(tmp_path / "job"), hand_star)
    initial_sessions = play(
        live_table,
        ("2026-01-01 10:00", 1, 0.5),
        ("2026-01-01 12:00", 1, 0.5),
        ("2026-01-01 13:00:01", 2, 0.5),
    )
    assert len(initial_sessions) == 3
    merged_session, last_session = play(live_table, ("2026-01-01 11:00", None, 0.5))
    assert merged_session == (
        1,
        datetime(2026, 1, 1, 10),
        datetime(2026, 1, 1, 12),
        3,
        1,
    )
    assert last_session[3:] == (1, 1)


def test_continue_watching_restores_completed_title_only_on_newer_event(
    spark, hand_star, tmp_path, play
):
    live_table = playback.ContinueWatching(spark, str(tmp_path / "job"), hand_star)
    assert play(live_table, ("2026-01-02", 1, 0.95)) == []
    assert play(live_table, ("2026-01-01", 1, 0.2)) == []
    assert [row[-1] for row in play(live_table, ("2026-01-03", 1, 0.1))] == [0.1]


def test_live_table_raises_on_missing_checkpoint(spark, hand_star, tmp_path, play):
    live_table = playback.ContinueWatching(spark, str(tmp_path / "job"), hand_star)
    live_table.table.merge(0, empty_table(spark, live_table.stored))
    with pytest.raises(FileNotFoundError, match="would count twice"):
        play(live_table, ("2026-01-02", 1, 0.5))


@pytest.mark.parametrize(
    "job", [playback.HourlyAudience, playback.TrendingTitles, sessions.ViewingSessions]
)
def test_deduplicates_late_events_without_state_or_scanning_other_partitions(
    spark, hand_star, tmp_path, job
):
    live_table = job(spark, str(tmp_path / "job"), hand_star)
    old_event = (1, datetime(2026, 1, 1, 12), 1, 1, 1, 0.5)
    recent_event = (2, datetime(2026, 3, 2, 12), 1, 1, 1, 0.5)
    append_feed_file(tmp_path, WATCH_PROGRESS, [old_event, recent_event])
    live_table.follow(str(tmp_path)).awaitTermination()

    partition_backup = {
        path: path.read_bytes()
        for path in tmp_path.glob("job/*/*/day=2026-03-02/*.parquet")
    }
    for path in partition_backup:
        path.write_bytes(b"deliberately corrupted for the test")
    append_feed_file(tmp_path, WATCH_PROGRESS, [old_event, (3, *old_event[1:])])
    query = live_table.follow(str(tmp_path))
    query.awaitTermination()
    for path, content in partition_backup.items():
        path.write_bytes(content)
    assert partition_backup and not query.lastProgress["stateOperators"]
    assert {row.report_count for row in live_table.read().collect()} == {2, 1}


def test_trending_titles_for_one_day_cover_trailing_week(
    spark, hand_star, tmp_path, play
):
    live_table = playback.TrendingTitles(spark, str(tmp_path / "job"), hand_star)
    rankings = play(
        live_table,
        ("2026-01-01", 1, 0.5),
        ("2026-01-02", 2, 0.5),
        ("2026-01-08", 2, 0.5),
        ("2026-01-09", 2, 0.5),
    )
    day = date(2026, 1, 8)
    assert (
        rows_of(live_table.read(day))
        == [row for row in rankings if row[0] == day]
        == [(day, 1, 2, 2)]
    )


def test_dashboard_totals_include_only_committed_batches(
    spark, hand_folder, tmp_path, monkeypatch
):
    store = create_scratch_copy(spark, hand_folder)
    submissions_df = create_df(spark, SUBMISSIONS, [form(1), form(2, "2027-05-05")])

    def refresh_view_counts() -> dict[str, int]:
        live_table = totals.DashboardTotals(spark, str(tmp_path), store.open())
        live_table.follow(store.folder, files_per_batch=1).awaitTermination()
        return {row.label: row.view_count for row in live_table.read().collect()}

    assert refresh_view_counts()["all"] == 7
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Batch, "commit", lambda _: 1 / 0)
        append_views(store, submissions_df)
    assert refresh_view_counts()["all"] == 7
    append_views(store, submissions_df)
    assert refresh_view_counts().items() >= {"all": 9, "2027-05": 1}.items()
    append_views(store, create_df(spark, SUBMISSIONS, [form(3)]))
    store.compact()
    store.remove_own_replaced()
    assert refresh_view_counts()["all"] == 10


def test_ingest_handles_out_of_order_submissions_and_auto_compacts(
    spark, hand_folder, tmp_path
):
    store = create_scratch_copy(spark, hand_folder)
    for submission_id in (4, 2, 3, 1):
        append_feed_file(
            tmp_path, SUBMISSIONS, [signup_form(submission_id), signup_form(4)]
        )
    stream_df = read_table_stream(spark, str(tmp_path), SUBMISSIONS, files_per_batch=1)
    forms.ingest_stream(
        stream_df, store, str(tmp_path / "checkpoint"), str(tmp_path), compact_after=2
    ).awaitTermination()
    assert store.state().live_batches == [0, 6] and store.open().fact_view.count() == 11
    assert not Path(
        store.folder.removeprefix("file:"), "fact_view.parquet", "batch=1"
    ).exists()
    assert (
        read_dashboard(spark, str(tmp_path))
        .filter("label = 'view_count'")
        .first()
        .value
        == 11
    )
