"""Tests for write jobs: stored output, idempotency and crash recovery."""

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import (
    make_sql_check,
    assert_matches_sql,
    fetch_rows,
    query_name,
    rows_of,
)
from tests.tables import HANDWRITTEN_ROWS, calendar_row, form, create_df, signup_form
from tests.test_scaling import get_query_plan
from viewmart import StarStore, open_star
from viewmart.model import (
    DIM_DATE,
    DIM_TITLE,
    DIM_USER,
    EXPORTS,
    FACT_VIEW,
    STAR_TABLES,
    SUBMISSIONS,
    WATCH_PROGRESS,
)
from viewmart.plans import (
    append,
    history,
    load,
    playback,
    publish,
    queries,
    script,
    sql,
    summary,
    totals,
)
from viewmart.quality.sql import (
    AUDIT_STAR_SQL,
    VALIDATED_EXPORT_CTES,
    STORED_TABLE_NAMES,
)
from viewmart.reports import sql as reports_sql
from viewmart.reports.dashboard import get_headline_kpis
from viewmart.sources.files import Journal
from viewmart.sources.store import Batch, StoreError, create_scratch_copy
from viewmart.sources.tables import read_export

JOB_CASES = [
    (queries.create_star, sql.CREATE_STAR_SQL),
    (queries.load_star, sql.LOAD_STAR_SQL),
    (queries.quarantine_rows, sql.QUARANTINE_ROWS_SQL),
    (queries.load_table, sql.LOAD_TABLE_SQL),
    (queries.append_views, sql.APPEND_VIEWS_SQL),
    (queries.resume_append, sql.RESUME_APPEND_SQL),
    (queries.compact_star, sql.COMPACT_STAR_SQL),
    (queries.append_playback, sql.APPEND_PLAYBACK_SQL),
    (queries.backfill_history, sql.BACKFILL_HISTORY_SQL),
    (queries.append_and_refresh, sql.APPEND_AND_REFRESH_SQL),
    (queries.publish_reports, sql.PUBLISH_REPORTS_SQL),
    (queries.dashboard_snapshot, sql.DASHBOARD_SNAPSHOT_SQL),
    (queries.rebuild_and_publish, sql.REBUILD_AND_PUBLISH_SQL),
    (queries.merge_title_month_totals, sql.TITLE_MONTH_TOTALS_SQL),
]

FORMS = [
    signup_form(12, "2026-02-07", completed="s", rating="5"),
    form(10, "2026-01-02"),
    form(10, "2026-01-02"),
    signup_form(11, "2026-03-03", title_id=99),
]


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*_):
    raise SimulatedCrash


def assert_store_integrity(store: StarStore) -> None:
    """Assert that the raw files, including uncommitted ones, pass every audit rule."""
    assert [
        row
        for row in fetch_rows(store.folder.removeprefix("file:"), AUDIT_STAR_SQL)
        if row[-1]
    ] == []


@pytest.fixture
def store(spark, hand_folder) -> StarStore:
    return create_scratch_copy(spark, hand_folder)


@pytest.mark.parametrize(("query", "statement"), JOB_CASES, ids=query_name)
def test_matches_sql(on_every_input, query, statement):
    on_every_input(make_sql_check(query, statement))


def test_append_inserts_only_rows_required_by_accepted_forms(spark, store):
    assert append.append_views(
        store, create_df(spark, SUBMISSIONS, FORMS)
    ) == append.AppendResult(2, 1, 9)
    expected_new_rows = {
        DIM_USER: [(6, "Noa", 30, "Lumia", "free", date(2026, 2, 7))],
        DIM_DATE: [calendar_row(6, date(2026, 2, 7))],
        FACT_VIEW: [(8, 1, 1, 1, 2, 30, 0, None), (9, 6, 1, 1, 6, 30, 1, 5)],
    }
    for table in STAR_TABLES:
        assert sorted(rows_of(store.open().table(table))) == HANDWRITTEN_ROWS[
            table
        ] + expected_new_rows.get(table, [])
    assert rows_of(store.quarantined(SUBMISSIONS)) == [(*FORMS[3], "title_id")]

    overlapping_df = create_df(spark, SUBMISSIONS, [*FORMS, form(13, user_id=6)])
    assert append.append_views(store, overlapping_df) == append.AppendResult(1, 0, 10)
    assert append.backfill(store, overlapping_df) == [append.AppendResult(0, 0, 10)] * 3
    assert store.state().batch == 2


def test_crash_before_commit_does_not_lose_or_duplicate_rows(spark, store, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Batch, "commit", stop)
        append.append_views(store, create_df(spark, SUBMISSIONS, FORMS))
    assert store.open().fact_view.count() == 7

    append.PendingAppend(
        store, create_df(spark, SUBMISSIONS, [form(20)])
    ).write_dimensions()
    assert_store_integrity(store)
    assert append.append_views(
        store, create_df(spark, SUBMISSIONS, [*FORMS, form(20)])
    ) == append.AppendResult(3, 1, 10)
    assert_store_integrity(store)


def test_full_load_replaces_all_data_and_loads_or_quarantines_each_row(
    spark, store, rough_folder
):
    append.append_views(store, create_df(spark, SUBMISSIONS, FORMS))
    load.load_star(store, read_export(spark, rough_folder))
    for entity, table in zip(STORED_TABLE_NAMES, STAR_TABLES):
        base_sql = f"WITH {VALIDATED_EXPORT_CTES} FROM screened_{entity}"
        valid_sql = (
            f"{base_sql} SELECT * EXCLUDE (line_id, faults, failed) WHERE failed = []"
        )
        rejected_sql = (
            f"{base_sql} SELECT * EXCLUDE (faults, failed) WHERE failed <> []"
        )
        assert_matches_sql(store.open().table(table), valid_sql, rough_folder)
        assert_matches_sql(
            store.quarantined(EXPORTS[table]).drop("failed_rules"),
            rejected_sql,
            rough_folder,
        )
    assert store.quarantined(SUBMISSIONS).isEmpty()
    # The previous star's files are retained for active readers until explicitly removed.
    store.remove_own_replaced()
    assert not store.replaced_folders()
    assert_store_integrity(store)


def test_form_can_reference_earlier_but_not_later_signup_in_same_batch(spark, store):
    forms = [
        form(1, user_id=6),
        signup_form(2),
        form(3, user_id=6),
        form(4, user_id=6, rating="9"),
        form(5, user_id=7),
    ]
    assert append.append_views(
        store, create_df(spark, SUBMISSIONS, forms)
    ) == append.AppendResult(2, 3, 9)
    failed_rules = dict(
        rows_of(store.quarantined(SUBMISSIONS).select("submission_id", "failed_rules"))
    )
    assert failed_rules == {1: "user_id", 4: "rating", 5: "user_id"}
    next_batch_df = create_df(
        spark, SUBMISSIONS, [signup_form(6), form(7, user_id=7), form(8, user_id=6)]
    )
    assert append.append_views(store, next_batch_df) == append.AppendResult(3, 0, 12)


def test_user_key_assignment_sorts_only_signups_and_rejected_forms(
    spark, store, monkeypatch
):
    row_counts = []
    original_assign_keys = append.assign_keys
    monkeypatch.setattr(
        append,
        "assign_keys",
        lambda df, *args: row_counts.append(df.count())
        or original_assign_keys(df, *args),
    )
    append.append_views(
        store,
        create_df(
            spark,
            SUBMISSIONS,
            [signup_form(0), form(1, rating="9"), *map(form, range(2, 50))],
        ),
    )
    append.append_views(
        store, create_df(spark, SUBMISSIONS, list(map(form, range(50, 60))))
    )
    assert row_counts == [2, 49, 10]


def test_new_forms_skip_deduplication_join_and_replayed_forms_skip_validation(
    spark, store, tmp_path, monkeypatch
):
    append.append_views(store, create_df(spark, SUBMISSIONS, [form(1)]))
    create_df(spark, SUBMISSIONS, [form(2), form(3)]).write.parquet(f"{tmp_path}/forms")
    forms_df = spark.read.parquet(f"{tmp_path}/forms")
    input_files = []
    original_check_forms = append.check_forms

    def check_forms_spy(df, star, probe):
        input_files.append(set(df.inputFiles()))
        return original_check_forms(df, star, probe)

    monkeypatch.setattr(append, "check_forms", check_forms_spy)
    assert [append.append_views(store, forms_df).accepted for _ in range(2)] == [2, 0]
    assert input_files == [set(forms_df.inputFiles()), set()]


def test_append_handles_nulls_duplicates_and_empty_or_fully_rejected_batches(
    cluster_like, hand_folder
):
    store = create_scratch_copy(cluster_like, hand_folder)
    null_form = (2, datetime(2026, 9, 9), *[None] * 10)
    batches = [
        [null_form, null_form],
        [],
        [signup_form(1), signup_form(1), null_form, form(3, "2026-08-08", user_id=6)],
    ]
    results = [
        append.append_views(store, create_df(cluster_like, SUBMISSIONS, forms))
        for forms in batches
    ]
    assert [(result.accepted, result.rejected) for result in results] == [
        (0, 1),
        (0, 0),
        (2, 0),
    ]
    failed_rules = "age,completed,device_id,minutes_watched,plan,title_id"
    assert rows_of(store.quarantined(SUBMISSIONS)) == [(*null_form, failed_rules)]
    assert rows_of(store.rows_added(DIM_DATE, after_batch=0)) == [
        calendar_row(6, date(2026, 8, 8))
    ]
    views = sorted(rows_of(store.rows_added(FACT_VIEW, after_batch=0)))
    assert views == [(8, 6, 1, 1, 2, 30, 0, None), (9, 6, 1, 1, 6, 30, 0, None)]


def test_retry_recovers_forms_once_and_updates_failed_rules_for_the_rest(
    spark, store, monkeypatch
):
    def get_failed_rules() -> list[tuple]:
        return sorted(
            rows_of(
                store.quarantined(SUBMISSIONS).select("submission_id", "failed_rules")
            )
        )

    forms = [
        signup_form(1, "2026-07-01", title_id=9),
        form(2, user_id=6),
        form(3, title_id=9, rating="0"),
        form(4),
    ]
    forms_df = create_df(spark, SUBMISSIONS, forms)
    append.append_views(store, forms_df)
    titles_df = create_df(
        spark,
        EXPORTS[DIM_TITLE],
        [(key, key, "Beta", "filme", "Drama", 2026, 90, "L") for key in (1, 9)],
    )
    assert load.load_table(
        store, DIM_TITLE, titles_df, keep_ids=True
    ) == load.LoadResult(1, 1)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Batch, "commit", stop)
        append.retry_rejected(store)
    assert get_failed_rules() == [
        (1, "title_id"),
        (2, "user_id"),
        (3, "rating,title_id"),
    ]

    assert append.retry_rejected(store) == append.AppendResult(2, 1, 10)
    assert sorted(rows_of(store.open().fact_view))[-2:] == [
        (9, 6, 9, 1, 6, 30, 0, None),
        (10, 6, 1, 1, 2, 30, 0, None),
    ]
    assert_store_integrity(store)
    store.compact()
    state = store.state()
    assert append.retry_rejected(store) == append.AppendResult(0, 1, 10)
    assert append.append_views(store, forms_df) == append.AppendResult(0, 0, 10)
    assert get_failed_rules() == [(3, "rating")] and store.state() == state


def test_compaction_preserves_rows_and_deduplication_state(spark, store, monkeypatch):
    def collect_all_rows() -> list:
        dfs = [
            *map(store.open().table, STAR_TABLES),
            *map(store.quarantined, (SUBMISSIONS, WATCH_PROGRESS)),
        ]
        return [sorted(rows_of(df)) for df in dfs]

    folder = Path(store.folder.removeprefix("file:"))
    forms_df = create_df(spark, SUBMISSIONS, FORMS)
    progress_rows = [
        (10, datetime(2026, 5, 1), 1, 1, 1, 1.0),
        (11, datetime(2026, 6, 1), None, None, None, None),
    ]
    progress_df = create_df(spark, WATCH_PROGRESS, progress_rows)
    append.append_views(store, forms_df)
    assert playback.append_playback(
        StarStore(spark, store.folder), progress_df
    ) == append.AppendResult(1, 1, 10)
    rows_before = collect_all_rows()
    initial_files = set(folder.glob("*/batch=0/*"))
    assert rows_before[-1][0][-1] == "device_id,title_id,user_id,watched_fraction"

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Batch, "commit", stop)
        store.compact()
    store.remove_own_replaced()
    assert collect_all_rows() == rows_before
    for _ in range(2):
        store.compact()
        store.remove_own_replaced()
        assert store.state().live_batches == [0, 3]
    assert (
        collect_all_rows() == rows_before
        and set(folder.glob("*/batch=0/*")) == initial_files
    )
    assert {Path(path).name for path in store.replaced_folders()} == {"batch=2"}
    replay_results = {
        append.append_views(store, forms_df),
        playback.append_playback(store, progress_df),
    }
    assert replay_results == {append.AppendResult(0, 0, 10)}


@pytest.mark.parametrize("split_bytes", [20_000, 1 << 27])
def test_compaction_avoids_shuffle_and_writes_one_file_per_split(
    spark, hand_folder, monkeypatch, split_bytes
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    store = create_scratch_copy(session, hand_folder)
    literal_exprs = [f"1 AS {name}" for name in list(FACT_VIEW.columns)[1:]]
    for start in (1000, 2000, 3000):
        batch = store.begin_append()
        batch.write(
            FACT_VIEW,
            session.range(start, start + 1000, 1, 4).selectExpr(
                "id AS view_id", *literal_exprs
            ),
        )
        batch.commit()
    folder = Path(store.folder.removeprefix("file:"), FACT_VIEW.file_name)
    plans = []
    store_rows = Batch.store_rows
    monkeypatch.setattr(
        Batch,
        "store_rows",
        lambda *args: plans.append(get_query_plan(args[-1])) or store_rows(*args),
    )
    store.compact()
    assert plans and not any("Exchange" in plan for plan in plans)
    assert len(list(folder.glob("batch=4/*.parquet"))) in (
        range(2, 6) if split_bytes == 20_000 else [1]
    )
    assert sorted(
        row[0] for row in rows_of(store.rows_added(FACT_VIEW, after_batch=1))
    ) == list(range(2000, 4000))


def test_star_cannot_be_copied_onto_itself(store):
    with pytest.raises(StoreError, match="onto itself"):
        store.replace({FACT_VIEW: store.open().fact_view})
    assert store.open().fact_view.count() == 7


def test_backfill_merges_export_exactly_once_after_crash(
    spark, store, tiny_folder, monkeypatch
):
    export = read_export(spark, tiny_folder)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Batch, "commit", stop)
        history.backfill_history(store, export)
    result = history.backfill_history(store, export)
    assert (
        result.total_views == 7 + result.accepted == 7 + store.id_map(FACT_VIEW).count()
    )
    assert result.rejected == store.quarantined(EXPORTS[FACT_VIEW]).count()
    assert result.accepted + result.rejected == export[FACT_VIEW].count()
    repartitioned_export = {table: df.repartition(3) for table, df in export.items()}
    assert history.backfill_history(store, repartitioned_export) == append.AppendResult(
        0, 0, result.total_views
    )
    assert_store_integrity(store)


def test_failed_job_preserves_previous_star_report_and_snapshot(
    spark, store, hand_star, tiny_folder, tmp_path
):
    def inject_overflow(df):
        return df.withColumn("title_id", df.title_id * 2**62 * 4)

    export = read_export(spark, tiny_folder)
    publish.publish_dashboard(hand_star, str(tmp_path))
    publish.publish_reports(hand_star, str(tmp_path), ["top_titles"])
    broken_star = hand_star.with_views(inject_overflow(hand_star.fact_view))
    for job in (
        lambda: load.load_star(
            store, export | {FACT_VIEW: inject_overflow(export[FACT_VIEW])}
        ),
        lambda: publish.publish_dashboard(broken_star, str(tmp_path)),
        lambda: publish.publish_reports(broken_star, str(tmp_path), ["top_titles"]),
    ):
        with pytest.raises(Exception, match="overflow"):
            job()
    assert (
        store.open().fact_view.count()
        == get_headline_kpis(publish.read_dashboard(spark, str(tmp_path))).first()[0]
        == 7
    )
    assert pq.read_table(tmp_path / "top_titles").num_rows


def test_reload_replaces_star_only_on_commit(spark, store, tiny_folder, monkeypatch):
    def get_total_views() -> int:
        return (
            totals.with_current_totals(store)
            .totals(DIM_USER)
            .groupBy()
            .sum("view_count")
            .first()[0]
        )

    export = read_export(spark, tiny_folder)
    forms_df = create_df(spark, SUBMISSIONS, FORMS)
    first_result = append.append_views(store, forms_df)
    previous_views_df = store.open().fact_view
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Batch, "commit", stop)
        load.load_star(store, export)
    assert store.open().fact_view.count() == get_total_views() == 9
    assert load.get_quarantined_lines(store).isEmpty()

    load.load_star(store, export)
    loaded_count = (
        export[FACT_VIEW].count() - store.quarantined(EXPORTS[FACT_VIEW]).count()
    )
    assert (
        store.open().fact_view.count()
        == get_total_views()
        == store.state().row_count(FACT_VIEW)
        == loaded_count
    )
    assert previous_views_df.count() == 9 and store.quarantined(SUBMISSIONS).isEmpty()
    assert {Path(path).name for path in store.replaced_folders()} == {
        "batch=0",
        "batch=1",
    }
    replay_result = append.append_views(store, forms_df)
    assert (
        replay_result.accepted + replay_result.rejected
        == first_result.accepted + first_result.rejected
    )
    store.remove_own_replaced()
    assert not store.replaced_folders()
    assert_store_integrity(store)


def test_incremental_refresh_writes_only_changed_totals_and_updates_rankings(
    spark, small_folder, tmp_path
):
    store = create_scratch_copy(spark, small_folder)
    folder = Path(store.folder.removeprefix("file:"))
    view = store.open().fact_view.first()
    publish.refresh_dashboard(store, str(tmp_path))
    files_before = set(folder.glob("_totals/**/*.parquet"))
    foreign_keys = {"title_id": view.title_id, "device_id": view.device_id}
    forms = [
        signup_form(i, minutes_watched=str(10**i), **foreign_keys) for i in range(10)
    ]
    append.append_views(store, create_df(spark, SUBMISSIONS, forms))
    publish.refresh_dashboard(store, str(tmp_path))
    new_files = set(folder.glob("_totals/**/*.parquet")) - files_before
    assert sum(pq.read_metadata(path).num_rows for path in new_files) == 10 + 3
    assert_matches_sql(
        publish.read_dashboard(spark, str(tmp_path)),
        sql.DASHBOARD_SNAPSHOT_SQL,
        str(folder),
    )


def test_load_table_assigns_ids_from_one_in_new_star(spark, tmp_path):
    store = StarStore(spark, str(tmp_path))
    load.create_star(store)
    load.create_star(store)
    rows = [
        (2, None, "", "serie", "Drama", 2020, 40, "L"),
        (1, 7, "Too short", "filme", "Drama", 2020, 0, "L"),
    ]
    for _ in range(2):
        assert load.load_table(
            store, DIM_TITLE, create_df(spark, EXPORTS[DIM_TITLE], rows)
        ) == load.LoadResult(1, 1)
    assert sorted(row.title_id for row in store.open().dim_title.collect()) == [1, 2]

    orphan_df = create_df(
        spark, EXPORTS[FACT_VIEW], [(1, None, 5, 2, 5, 5, 10, 0, None)]
    )
    assert load.load_table(store, FACT_VIEW, orphan_df) == load.LoadResult(0, 1)


def test_rebuild_replaces_all_outputs_after_crash(
    spark, tiny_folder, rough_folder, tmp_path, monkeypatch
):
    folder = str(tmp_path)
    publish.rebuild_and_publish(read_export(spark, tiny_folder), folder)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Batch, "commit", stop)
        publish.rebuild_and_publish(read_export(spark, rough_folder), folder)

    monthly_df = publish.rebuild_and_publish(read_export(spark, rough_folder), folder)[
        "monthly_audience"
    ]
    assert_matches_sql(monthly_df, sql.REBUILD_AND_PUBLISH_SQL, rough_folder)
    published_views = (
        get_headline_kpis(publish.read_dashboard(spark, folder)).first().view_count
    )
    assert published_views == sum(month.view_count for month in monthly_df.collect())


def test_republishing_overwrites_each_report_with_expected_rows(
    spark, hand_star, rough_folder, tmp_path
):
    publish.publish_reports(hand_star, str(tmp_path), ["top_titles"])
    reports = publish.publish_reports(
        publish.with_shared_totals(open_star(spark, rough_folder)), str(tmp_path)
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == sorted(reports)
    for name in reports:
        statement = getattr(reports_sql, f"{name.upper()}_SQL")
        assert_matches_sql(
            spark.read.parquet(str(tmp_path / name)), statement, rough_folder
        )


def test_snapshot_is_ordered_json_with_unescaped_unicode(hand_star, tmp_path):
    publish.publish_dashboard(hand_star, str(tmp_path))
    (json_text,) = [
        path.read_text(encoding="utf-8")
        for path in (tmp_path / "dashboard").glob("*.json")
    ]
    panels = {
        record["panel"]: record["entries"]
        for record in map(json.loads, json_text.splitlines())
    }
    assert len(panels) == 10 and panels["best_rated_table"] == []
    assert [(entry["label"], entry["value"]) for entry in panels["genre_views"]] == [
        ("Ação", 5),
        ("Drama", 2),
    ]
    assert "Ação" in json_text


def test_refresh_reads_only_new_views_and_detects_replaced_star(
    spark, store, hand_star, tmp_path
):
    def get_total_views() -> int:
        return (
            totals.with_current_totals(store)
            .totals(DIM_USER)
            .groupBy()
            .sum("view_count")
            .first()[0]
        )

    assert get_total_views() == 7
    append.append_views(store, create_df(spark, SUBMISSIONS, FORMS))
    for old_file in Path(
        store.folder.removeprefix("file:"), "fact_view.parquet", "batch=0"
    ).glob("*.parquet"):
        old_file.write_bytes(b"deliberately corrupted for the test")
    assert get_total_views() == 9
    store.replace({table: hand_star.table(table) for table in STAR_TABLES})
    assert get_total_views() == 7


@pytest.mark.parametrize("notes_before_stop", [0, 1])
def test_merge_recovers_from_crash_without_rewriting_other_partitions(
    spark, hand_star, hand_folder, tmp_path, monkeypatch, notes_before_stop
):
    monthly_totals = summary.TitleMonthTotals(spark, str(tmp_path))
    monthly_totals.merge(summary.split_into_increments(hand_star, 2)[0])
    december_files = list(tmp_path.glob("*/year=2025/month=12/*.parquet"))

    side_effects = iter([Journal.record] * notes_before_stop + [stop])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Journal, "record", lambda *args: next(side_effects)(*args))
        monthly_totals.merge(hand_star)
    monthly_totals.merge(hand_star)
    assert_matches_sql(monthly_totals.read(), sql.TITLE_MONTH_TOTALS_SQL, hand_folder)
    assert december_files and all(path.exists() for path in december_files)


def test_example_script_matches_duckdb(spark, rough_folder, tmp_path):
    sql_text = queries.EXAMPLE_SCRIPT.read_text(encoding="utf-8")
    results = script.run_sql_script(
        open_star(spark.newSession(), rough_folder), sql_text, str(tmp_path)
    )
    expected = {
        name: fetch_rows(rough_folder, statement)
        for name, statement in script.parse_named_statements(sql_text).items()
    }
    for name, rows in expected.items():
        assert sorted(rows_of(results[name])) == sorted(rows)
    expected_index = [
        (position, name, len(rows))
        for position, (name, rows) in enumerate(expected.items(), 1)
    ]
    assert (
        rows_of(queries.run_sql_script(spark.newSession(), rough_folder))
        == expected_index
    )


def test_script_supports_portuguese_identifiers(spark, hand_folder, tmp_path):
    sql_text = """
        SELECT pais, dia_semana, max(avaliacao) AS melhor
        FROM fato_visualizacoes JOIN dim_usuarios ON usuario_id = dim_usuarios.id
        JOIN dim_tempo ON tempo_id = dim_tempo.id WHERE ano = 2025 GROUP BY ALL"""
    results = script.run_sql_script(
        open_star(spark.newSession(), hand_folder), sql_text, str(tmp_path)
    )
    assert rows_of(results["query_01"]) == [("Lumia", "Quarta", 5)]


def test_semicolons_in_quotes_and_comments_do_not_split_statements():
    sql_text = "-- it's; first\nSELECT ';', \"a;\", `b;`, 'c\\';' /* ; */;\n-- name: second\nSELECT 2;; -- the end"
    assert script.parse_named_statements(sql_text) == {
        "query_01": "-- it's; first\nSELECT ';', \"a;\", `b;`, 'c\\';' /* ; */",
        "second": "-- name: second\nSELECT 2",
    }


@pytest.mark.parametrize(
    "statement",
    ["DROP VIEW dim_user", "SELECT nothing FROM dim_user", "SELECT 1 AS a, 2 AS a"],
)
def test_script_with_invalid_statement_writes_no_output(
    spark, hand_folder, tmp_path, statement
):
    star = open_star(spark.newSession(), hand_folder)
    with pytest.raises(script.ScriptError, match="query_02"):
        script.run_sql_script(star, f"SELECT 1 AS one; {statement}", str(tmp_path))
    assert not any(tmp_path.iterdir())


def test_script_supports_nested_comments_and_raw_strings(spark, hand_folder, tmp_path):
    sql_text = r"/* a /* b */ c; d */ SELECT 1 AS x; SELECT r'\' AS x; SELECT 'b' AS y"
    results = script.run_sql_script(
        open_star(spark.newSession(), hand_folder), sql_text, str(tmp_path)
    )
    assert [rows_of(result) for result in results.values()] == [
        [(1,)],
        [("\\",)],
        [("b",)],
    ]


def test_ungrouped_column_error_references_example_query(spark, hand_folder, tmp_path):
    sql_text = "SELECT title, count(*) FROM fact_view JOIN dim_title USING (title_id) GROUP BY title_id"
    with pytest.raises(script.ScriptError, match="most_viewed_titles"):
        script.run_sql_script(
            open_star(spark.newSession(), hand_folder), sql_text, str(tmp_path)
        )
    assert "most_viewed_titles" in script.parse_named_statements(
        queries.EXAMPLE_SCRIPT.read_text(encoding="utf-8")
    )


def test_named_query_lists_most_viewed_genre(spark, hand_folder, empty_folder):
    assert {
        row.genre for row in queries.run_named_query(spark, hand_folder).collect()
    } == {"Ação"}
    assert queries.run_named_query(spark, empty_folder).isEmpty()
