"""Tests for the as-of join and for matching forms to playback reports."""

import random

import pytest

from tests.comparing import make_sql_check, assert_same_rows, rows_of
from tests.tables import create_df
from viewmart.ingest import queries, sql
from viewmart.operators import as_of
from viewmart.operators.as_of import TimestampedTable, as_of_join

EVENT_SCHEMA = "key string, time int, id bigint"


def test_forms_with_playback_match_sql(on_every_input):
    on_every_input(
        make_sql_check(queries.match_forms_to_playback, sql.FORMS_WITH_PLAYBACK_SQL)
    )


@pytest.mark.parametrize("session", ["spark", "cluster_like"])
def test_joins_latest_record_with_ties_nulls_duplicates_and_hot_key(request, session):
    rng = random.Random(0)
    keys = [None, *["hot"] * 20, *map(str, range(30))]
    times = [None, *[9] * 10, *range(20)]
    left_rows, right_rows = (
        [(rng.choice(keys), rng.choice(times), row_id) for row_id in range(size)]
        for size in (600, 200)
    )
    right_rows = [row for row in right_rows if row[1] not in (0, 1)] * 2

    def get_latest_id(key: str | None, time: int | None) -> int | None:
        candidates = (
            row[1:]
            for row in right_rows
            if None not in (key, time, row[1]) and row[0] == key
        )
        return max(
            (candidate for candidate in candidates if candidate[0] <= time),
            default=(None, None),
        )[1]

    sides = (
        TimestampedTable(
            create_df(request.getfixturevalue(session), EVENT_SCHEMA, side),
            "time",
            "id",
        )
        for side in (left_rows, right_rows)
    )
    joined_df = as_of_join(*sides, ["key"]).selectExpr("key", "time", "id", "match.id")
    assert_same_rows(
        rows_of(joined_df), [(*row, get_latest_id(*row[:2])) for row in left_rows]
    )


def test_single_key_and_timestamp_is_distributed_across_tasks(
    cluster_like, monkeypatch
):
    captured_dfs = []
    running_totals = as_of.running_totals
    monkeypatch.setattr(
        as_of,
        "running_totals",
        lambda *args: captured_dfs.append(running_totals(*args)) or captured_dfs[0],
    )
    table = TimestampedTable(
        cluster_like.range(20_000).selectExpr("1 AS key", "0 AS time", "id"),
        "time",
        "id",
    )
    assert rows_of(as_of_join(table, table, ["key"]).groupBy("match.id").count()) == [
        (19_999, 20_000)
    ]
    rows_per_task = (
        captured_dfs[0]
        .selectExpr("input_file_name() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(count for _, count in rows_per_task) < 40_000 / 3
