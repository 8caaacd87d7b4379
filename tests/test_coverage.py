"""Test greedy maximum coverage against a reference greedy implementation."""

import random

import pytest

from tests.brute_force import greedy_cover
from tests.comparing import assert_matches_sql, assert_same_rows, fetch_rows, rows_of
from tests.tables import create_df
from viewmart.audience import queries, sql
from viewmart.operators import coverage


def test_widest_reach_titles_match_reference_greedy_cover(on_every_input):
    def check(session, folder):
        names = dict(fetch_rows(folder, "SELECT title_id, title FROM dim_title"))
        selected = greedy_cover(
            fetch_rows(
                folder, "SELECT user_id, title_id FROM fact_view NATURAL JOIN dim_title"
            ),
            20,
        )
        expected = [
            (position, key, names[key], size, gain, covered)
            for key, position, gain, covered, size in selected
        ]
        actual = queries.widest_reach_titles(session, folder).toArrow()
        assert rows_of(actual) == expected
        assert_matches_sql(actual, sql.WIDEST_REACH_TITLES_SQL, folder, ordered=True)

    on_every_input(check)


@pytest.mark.parametrize("leaders", [1, 4])
def test_breaks_ties_by_lowest_id_across_all_items_and_stops_at_zero_gain(
    spark, leaders
):
    rng = random.Random(leaders)
    members = [-(2**63), -65, -1, 0, 63, 64, 2**63 - 1, *range(100, 111)]
    pairs = [
        (member, item) for item in range(-5, 25) for member in rng.sample(members, 4)
    ] * 2
    selected = rows_of(
        coverage.greedy_max_coverage(
            create_df(spark, "member bigint, item bigint", pairs), 20, leaders
        )
    )
    assert_same_rows(selected, greedy_cover(pairs, 20))
    assert len(selected) < 10


def test_selects_multiple_items_per_pass(spark, monkeypatch):
    calls = []
    overlap_counts = coverage._overlap_counts
    monkeypatch.setattr(
        coverage,
        "_overlap_counts",
        lambda *args: calls.append(args) or overlap_counts(*args),
    )
    memberships_df = spark.range(50_000).selectExpr(
        "id div 2 AS member", "floor(exp(pmod(hash(id), 700) / 100)) AS item"
    )
    assert (
        coverage.greedy_max_coverage(memberships_df, 20).count() == 20
        and len(calls) <= 5
    )
