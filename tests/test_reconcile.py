"""Tests for hash tree table comparison and star schema reconciliation."""

import random

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, rows_of
from tests.tables import form, create_df, signup_form
from viewmart.cli import main
from viewmart.model import SUBMISSIONS
from viewmart.operators.difference import compare_tables
from viewmart.plans.append import PendingAppend, append_views
from viewmart.plans.reconcile import reconcile_stars
from viewmart.sources.store import create_scratch_copy

SCHEMA = "id bigint, text string, one int, other int"


def reference_diff(left: dict[int, tuple], right: dict[int, tuple]) -> list[tuple]:
    def get_changed_columns(key: int) -> str:
        return ",".join(
            sorted(
                name
                for name, a, b in zip(("text", "one", "other"), left[key], right[key])
                if a != b
            )
        )

    return [
        *((key, "left_only", "") for key in left.keys() - right.keys()),
        *((key, "right_only", "") for key in right.keys() - left.keys()),
        *(
            (key, "changed", get_changed_columns(key))
            for key in left.keys() & right.keys()
            if get_changed_columns(key)
        ),
    ]


@pytest.mark.parametrize("max_ranges", [5, 1000])
def test_hash_tree_diff_matches_full_outer_join(cluster_like, max_ranges):
    rng = random.Random(0)
    keys = [None, -(2**63), *range(-500, 2500), 2**40, 2**63 - 1]
    left = dict.fromkeys(keys, ("é", 1, None))
    edits = [
        ("é", 1, None),
        ("É", 1, None),
        ("é ", 1, None),
        ("é", None, 1),
        (None, 1, 0),
    ]
    right = left | {
        key: rng.choice(edits) for key in [None, 2**63 - 1, *rng.sample(keys, 20)]
    }
    left[7], right[8], left[8], right[7] = edits[0], edits[0], edits[1], edits[1]
    for side in (left, right):
        for key in rng.sample(keys, 5):
            del side[key]
    dfs = (
        create_df(cluster_like, SCHEMA, [(key, *row) for key, row in side.items()])
        for side in (left, right)
    )
    result = compare_tables(*dfs, "id", leaf_rows=16, max_ranges=max_ranges)
    assert_same_rows(
        [row[:3] for row in rows_of(result.differences)], reference_diff(left, right)
    )
    assert (result.left_rows, result.right_rows) == (len(left), len(right))
    assert (result.compared_rows < 34 * 16) == (max_ranges == 1000)


def test_only_mismatched_key_ranges_are_shuffled_regardless_of_partitioning(spark):
    source_df = spark.range(1_000_000).selectExpr("id", "id % 7 AS value")
    modified_df = source_df.selectExpr(
        "id", "if(id IN (5, 777777), -1, value) AS value"
    ).orderBy("value")
    result = compare_tables(source_df, modified_df, "id")
    assert (
        sorted(row.row_id for row in result.differences.collect()) == [5, 777_777]
        and result.compared_rows < 600
    )
    self_comparison = compare_tables(source_df, source_df, "id")
    assert self_comparison.compared_rows == self_comparison.differences.count() == 0


def test_duplicate_rows_are_compared_as_multisets(spark):
    original = (1, "a", 1, 1)
    modified = (1, "b", 1, 1)
    left = [original, original, (2, "", 0, 0), (2, "", 0, 0)]
    right = [modified, modified, (2, "", 0, 0)]
    result = compare_tables(
        create_df(spark, SCHEMA, left),
        create_df(spark, SCHEMA, right),
        "id",
        leaf_rows=1,
    )
    differences = rows_of(result.differences.drop("left_row", "right_row"))
    assert sorted(differences) == [(1, "changed", "text", 4), (2, "left_only", "", 1)]


def test_reconcile_ignores_uncommitted_data_and_writes_differing_values(
    spark, hand_folder, tmp_path
):
    store = create_scratch_copy(spark, hand_folder)
    PendingAppend(
        store, create_df(spark, SUBMISSIONS, [signup_form(1)])
    ).write_dimensions()
    main(
        [
            "reconcile",
            "--left",
            hand_folder,
            "--right",
            store.folder,
            "--output",
            str(tmp_path),
        ]
    )
    assert pq.read_table(tmp_path / "dim_user_differences").num_rows == 0

    append_views(store, create_df(spark, SUBMISSIONS, [form(1)]))
    state = store.state()
    result = reconcile_stars(spark, hand_folder, store.folder, str(tmp_path))
    assert (
        rows_of(result.differences) == [("fact_view", 8, "right_only", "")]
        and store.state() == state
    )
    assert {("fact_view", 7, 8, 1, 0, 1, 0), ("dim_user", 5, 5, 0, 0, 0, 0)} < set(
        rows_of(result.summary)
    )
    (diff_row,) = pq.read_table(tmp_path / "fact_view_differences").to_pylist()
    assert (
        diff_row["left_row"] is None and diff_row["right_row"]["minutes_watched"] == 30
    )
