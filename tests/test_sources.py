"""Tests for table reads, star store commit semantics, incremental tables and scratch space."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, rows_of
from tests.tables import HANDWRITTEN_ROWS, create_df, to_arrow
from viewmart import StarStore, open_star
from viewmart.functions.measures import sum_expressions
from viewmart.model import (
    DIM_DEVICE,
    DIM_TITLE,
    DIM_USER,
    FACT_VIEW,
    STAR_TABLES,
    WATCH_PROGRESS,
    Table,
)
from viewmart.sources import results
from viewmart.sources.files import Journal
from viewmart.sources.incremental import IncrementalTable
from viewmart.sources.results import FORMATS, write_result
from viewmart.sources.scratch import materialize, new_scratch_folder, scratch_scope
from viewmart.sources.store import StoreError, create_scratch_copy
from viewmart.sources.tables import SchemaError, read_table

COUNTERS = Table("counters", {"name": "string", "hits": "bigint"})


def test_missing_table_or_column_raises_schema_error(spark, tmp_path):
    folder = tmp_path / "with space"
    folder.mkdir()
    with pytest.raises(SchemaError, match="dim_user is missing"):
        read_table(spark, str(folder), DIM_USER)
    pq.write_table(
        to_arrow(DIM_USER, HANDWRITTEN_ROWS[DIM_USER]).drop_columns(["age", "plan"]),
        folder / "dim_user.parquet",
    )
    with pytest.raises(SchemaError, match="lacks columns: age, plan"):
        read_table(spark, str(folder), DIM_USER)


@pytest.mark.parametrize("column", ["minutes_watched", "rating"])
@pytest.mark.parametrize(("files", "faulty"), [(2, 0), (2, 1), (20, 0), (20, 19)])
def test_column_missing_from_any_file_raises_schema_error(
    spark, tmp_path, column, files, faulty
):
    views = to_arrow(FACT_VIEW, [(1, 1, 1, 1, 1, 2**31 - 1, 0, None)])
    folder = tmp_path / "fact_view.parquet"
    folder.mkdir()
    for i in range(files):
        pq.write_table(views, folder / f"part {i}.parquet")
    assert read_table(spark, str(tmp_path), FACT_VIEW).count() == files
    pq.write_table(
        to_arrow(FACT_VIEW, HANDWRITTEN_ROWS[FACT_VIEW]).drop_columns([column]),
        folder / f"part {faulty}.parquet",
    )
    with pytest.raises(SchemaError, match=f"lacks columns: {column}"):
        read_table(spark, str(tmp_path), FACT_VIEW)


def test_feed_rejects_missing_timestamp_column_but_allows_nulls(spark, tmp_path):
    events = to_arrow(
        WATCH_PROGRESS,
        [(1, datetime(2026, 1, 1), 1, 1, 1, 0.5), (2, None, 1, 1, 1, 0.5)],
    )
    folder = tmp_path / WATCH_PROGRESS.file_name
    folder.mkdir()
    for i in range(20):
        pq.write_table(events, folder / f"part {i}.parquet")
    assert read_table(spark, str(tmp_path), WATCH_PROGRESS).count() == 40
    for invalid_file in (folder / "part 3.parquet", folder / "part 17.parquet"):
        pq.write_table(events.drop_columns(["reported_at"]), invalid_file)
        with pytest.raises(SchemaError, match="lacks columns: reported_at"):
            read_table(spark, str(tmp_path), WATCH_PROGRESS)
        pq.write_table(events, invalid_file)


def test_scratch_copy_preserves_rows_and_records_table_stats(spark, hand_folder):
    store = create_scratch_copy(spark, hand_folder)
    for table in STAR_TABLES:
        assert sorted(rows_of(store.open().table(table))) == HANDWRITTEN_ROWS[table]
    assert (
        store.state().row_count(FACT_VIEW),
        store.state().highest_id(DIM_TITLE),
    ) == (7, 4)


def test_uncommitted_and_abandoned_batches_are_not_visible(spark, hand_folder):
    store = create_scratch_copy(spark, hand_folder)
    store.begin_append().write(
        DIM_DEVICE, create_df(spark, DIM_DEVICE, [(5, "abandoned", "")])
    )
    snapshot = store.open()
    assert snapshot.dim_device.count() == 4

    batch = store.begin_append()
    batch.write(FACT_VIEW, create_df(spark, FACT_VIEW, [(8, 1, 1, 1, 1, 5, 0, None)]))
    batch.commit()
    assert (
        store.open().dim_device.count(),
        store.open().fact_view.count(),
        snapshot.fact_view.count(),
    ) == (4, 8, 7)


def test_partially_replaced_or_uninitialized_store_is_rejected(spark, hand_folder):
    store = create_scratch_copy(spark, hand_folder, [DIM_DEVICE])
    store.begin_replace()
    with pytest.raises(StoreError, match="being replaced"):
        open_star(spark, store.folder)
    with pytest.raises(StoreError, match="holds no stored star"):
        StarStore(spark, hand_folder).begin_append()


def test_incremental_merge_is_idempotent_reuses_folders_and_preserves_large_segments(
    spark, tmp_path
):
    def open_table(series: str = "") -> IncrementalTable:
        return IncrementalTable(
            spark,
            str(tmp_path),
            COUNTERS,
            sum_expressions("hits"),
            keep="hits != 0",
            series=series,
        )

    assert rows_of(open_table().read()) == []
    initial_counts = {str(i): 1 for i in range(100)}
    open_table().merge(0, create_df(spark, COUNTERS, list(initial_counts.items())))
    initial_files = set(tmp_path.glob("segment=*/*.parquet"))
    for version in range(1, 21):
        changes = create_df(
            spark,
            COUNTERS,
            [("always", 1), ("always", 1), ("flicker", -((-1) ** version))],
        )
        open_table().merge(version, changes)
        open_table().merge(version, changes)
        transient_counts = {"flicker": 1} if version % 2 else {}
        assert (
            dict(rows_of(open_table().read()))
            == initial_counts | {"always": 2 * version} | transient_counts
        )
    assert len(list(tmp_path.glob("segment=*"))) < 16
    assert initial_files <= {
        Path(uri.removeprefix("file://")) for uri in open_table().read().inputFiles()
    }
    assert rows_of(open_table("another source").read()) == []


@pytest.mark.parametrize("file_format", FORMATS)
def test_results_round_trip_in_every_format(spark, rough_folder, tmp_path, file_format):
    users = open_star(spark, rough_folder).dim_user.selectExpr(
        "*", "nullif(plan, 'free') AS paid_plan"
    )
    assert_same_rows(
        rows_of(write_result(users, str(tmp_path / "users"), file_format)),
        rows_of(users),
    )


def test_write_result_does_not_overwrite_unrelated_files(spark, tmp_path):
    notes = tmp_path / "notes.txt"
    notes.write_text("keep me")
    for path in (tmp_path, notes):
        with pytest.raises(FileExistsError):
            write_result(spark.range(1), str(path))
    assert notes.read_text() == "keep me"


def test_journal_returns_latest_entry(spark, tmp_path):
    assert Journal(spark, str(tmp_path)).latest() is None
    for number in range(18):
        Journal(spark, str(tmp_path)).record({"number": number})
        assert Journal(spark, str(tmp_path)).latest() == {"number": number}


def test_scratch_scope_uses_checkpoint_dir_and_cleans_up_only_its_own_folders(
    spark, tmp_path
):
    unscoped_dir = Path(new_scratch_folder(spark, "kept").removeprefix("file:"))
    unscoped_dir.mkdir()
    with scratch_scope(spark):
        (scoped_dir,) = {
            Path(uri.removeprefix("file://")).parent
            for uri in materialize(spark.range(3)).inputFiles()
        }
        assert scoped_dir.exists()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scoped_dir.is_relative_to(checkpoint_dir.removeprefix("file:"))
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "table")


def test_failed_overwrite_leaves_old_or_new_result_complete(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "report")
    save = results._save
    write_result(spark.range(2), path)
    assert write_result(spark.range(3), path).count() == 3
    assert [folder.name for folder in tmp_path.iterdir()] == ["report"]

    failing_df = spark.range(1, numPartitions=1).selectExpr(
        "CAST(raise_error('stopped') AS BIGINT) AS id"
    )
    with pytest.raises(Exception, match="stopped"):
        write_result(failing_df, path)
    assert spark.read.parquet(path).count() == 3

    monkeypatch.setattr(
        results,
        "_save",
        lambda df, dest, fmt: save(failing_df if dest == path else df, dest, fmt),
    )
    with pytest.raises(Exception, match="stopped"):
        write_result(spark.range(4), path)
    (success_marker,) = tmp_path.glob("*/_SUCCESS")
    assert spark.read.parquet(str(success_marker.parent)).count() == 4
