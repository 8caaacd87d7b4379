"""Tests for the individual ingestion steps."""

from datetime import datetime

import pytest

from tests.comparing import make_sql_check, query_name, rows_of
from tests.tables import form, create_df, signup_form
from viewmart.ingest import forms, progress, queries, sql
from viewmart.ingest.calendar import build_missing_days
from viewmart.model import SUBMISSIONS, WATCH_PROGRESS

INGEST_CASES = [
    (queries.build_calendar, sql.BUILD_CALENDAR_SQL),
    (queries.extend_calendar, sql.EXTEND_CALENDAR_SQL),
    (queries.assign_keys, sql.ASSIGN_KEYS_SQL),
    (queries.register_users, sql.REGISTER_USERS_SQL),
    (queries.clean_submissions, sql.CLEAN_SUBMISSIONS_SQL),
    (queries.resolve_references, sql.RESOLVE_REFERENCES_SQL),
    (queries.derive_watch_measures, sql.DERIVE_WATCH_MEASURES_SQL),
]


@pytest.mark.parametrize(("query", "statement"), INGEST_CASES, ids=query_name)
def test_matches_sql(on_every_input, query, statement):
    on_every_input(make_sql_check(query, statement))


def test_clean_submissions_validates_fields_independently(spark):
    # The malformed values are synthetic test data.
    submissions = [
        form(1, minutes_watched=" 045\t", completed="NÃO", rating=" ", age="not asked"),
        form(2, minutes_watched="0", completed="Sim", rating="6"),
        signup_form(3, age="121", plan=" premium ", completed=None),
    ]
    assert sorted(
        rows_of(forms.clean_submissions(create_df(spark, SUBMISSIONS, submissions)))
    ) == [
        (1, False, None, None, 45, 0, None, ""),
        (2, False, None, None, None, 1, None, "minutes_watched,rating"),
        (3, True, None, "premium", 30, None, None, "age,completed"),
    ]


def test_completion_uses_watched_fraction_not_minutes(spark, hand_star):
    fractions = (0.001, 0.9, 0.905, 1.01)
    reports = [
        (i, datetime(2026, 1, 1), None, 1, None, fraction)
        for i, fraction in enumerate(fractions)
    ]
    measures_df = progress.derive_watch_measures(
        create_df(spark, WATCH_PROGRESS, reports), hand_star.dim_title
    )
    assert sorted(rows_of(measures_df)) == [(0, 1, 1, 0), (1, 1, 90, 0), (2, 1, 90, 1)]


def test_build_missing_days_skips_existing_dates(hand_star):
    assert build_missing_days(
        hand_star.dim_date, hand_star.dim_date, highest_id=5
    ).isEmpty()
