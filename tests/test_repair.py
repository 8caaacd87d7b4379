"""Tests for repairing a star schema replica from its source."""

import pytest

from tests.comparing import assert_same_rows, rows_of
from tests.tables import form, create_df, signup_form
from viewmart import open_star
from viewmart.cli import main
from viewmart.model import DIM_TITLE, DIM_USER, FACT_VIEW, STAR_TABLES, SUBMISSIONS
from viewmart.plans.append import append_views
from viewmart.plans.repair import TableDrift, repair_star
from viewmart.sources.store import Batch, StarStore, create_scratch_copy


def assert_equal_stars(replica: StarStore, source_folder: str) -> None:
    stars = replica.open(), open_star(replica.spark, source_folder)
    for table in STAR_TABLES:
        assert_same_rows(*(rows_of(star.table(table)) for star in stars))


def test_repair_appends_new_rows_and_deduplication_state_to_lagging_replica(
    spark, hand_folder
):
    source = create_scratch_copy(spark, hand_folder)
    replica = create_scratch_copy(spark, hand_folder)
    forms_df = create_df(spark, SUBMISSIONS, [form(1), signup_form(2)])
    state_before = replica.state()
    append_views(source, forms_df)

    result = repair_star(replica, source.folder)
    assert (
        result.action == "appended" and replica.state().edition == state_before.edition
    )
    assert (result.drift["fact_view"], result.drift["dim_title"]) == (
        TableDrift(2, 0, 0, 2),
        TableDrift(0, 0, 0, 0),
    )
    assert replica.rows_added(FACT_VIEW, after_batch=state_before.batch).count() == 2
    assert replica.state().row_counts == source.state().row_counts

    append_views(replica, forms_df)
    assert_equal_stars(replica, source.folder)


def test_repair_rewrites_corrupted_replica_atomically_and_is_idempotent(
    spark, hand_folder, tmp_path, monkeypatch, capsys
):
    star = open_star(spark, hand_folder)
    replica = StarStore(spark, str(tmp_path))
    corrupted_tables = {table: star.table(table) for table in STAR_TABLES}
    corrupted_tables[DIM_USER] = star.dim_user.union(
        star.dim_user.orderBy("user_id").limit(1)
    )
    corrupted_tables[DIM_TITLE] = star.dim_title.orderBy("title_id").offset(1)
    corrupted_tables[FACT_VIEW] = star.fact_view.withColumn(
        "minutes_watched", star.fact_view.minutes_watched + 1
    )
    replica.replace(corrupted_tables)

    def fail_commit(batch: Batch) -> None:
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Batch, "commit", fail_commit)
        repair_star(replica, hand_folder)
    assert_same_rows(
        rows_of(replica.open().fact_view), rows_of(corrupted_tables[FACT_VIEW])
    )

    result = repair_star(replica, hand_folder)
    drifted = {name: drift for name, drift in result.drift.items() if drift.total}
    assert drifted == {
        "dim_user": TableDrift(0, 1, 0, 0),
        "dim_title": TableDrift(1, 0, 0, 0),
        "fact_view": TableDrift(0, 0, 7, 0),
    }
    assert result.action == "rewritten"
    assert_equal_stars(replica, hand_folder)

    repaired_state = replica.state()
    main(["repair", "--input", hand_folder, "--star", replica.folder])
    assert (
        capsys.readouterr().out.startswith("unchanged")
        and replica.state() == repaired_state
    )
