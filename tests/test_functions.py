"""Tests for scalar expressions against equivalent Python implementations."""

import math
import sys
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest

from tests.comparing import rows_of
from tests.tables import calendar_row, create_df
from viewmart.functions.dates import hour_start
from viewmart.functions.expressions import literal, concat_matching_names
from viewmart.functions.rounding import hours_to_tenths, ratio_half_up, whole_hours
from viewmart.functions.text import WHITE_SPACE, trim_whitespace, parse_unsigned_int
from viewmart.ingest.calendar import build_calendar


def test_ratio_half_up_rounds_ties_up(spark):
    pairs_df = spark.range(60_000).selectExpr("id div 200 AS a", "id % 200 AS b")
    for a, b, ratio in rows_of(
        pairs_df.selectExpr("a", "b", ratio_half_up("a", "b", 2))
    ):
        assert ratio == (
            math.floor(Fraction(100 * a, b) + Fraction(1, 2)) / 100 if b else None
        )


def test_hour_rounding_matches_python(spark):
    minutes_df = spark.range(50_000).union(spark.range(10**13, 10**13 + 1000))
    for minutes, whole, tenths in rows_of(
        minutes_df.selectExpr("id", whole_hours("id"), hours_to_tenths("id"))
    ):
        assert (whole, tenths) == (round(minutes / 60), round(minutes / 60, 1))


def test_whitespace_matches_unicode_definition():
    # Python treats the four ASCII separator control characters as whitespace, but Unicode does not.
    expected = {
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    } - set("\x1c\x1d\x1e\x1f")
    assert set(WHITE_SPACE) == expected


def test_trim_preserves_inner_whitespace_and_parse_requires_ascii_digits(spark):
    rows = [
        (f"{WHITE_SPACE}007{WHITE_SPACE}",),
        (" 1 2 ",),
        (None,),
        ("+5",),
        ("٣",),
        ("2147483648",),
    ]
    cleaned_df = create_df(spark, "text string", rows).selectExpr(
        f"{trim_whitespace('text')} AS clean", parse_unsigned_int("clean")
    )
    assert rows_of(cleaned_df) == [
        ("007", 7),
        ("1 2", None),
        ("", None),
        ("+5", None),
        ("٣", None),
        ("2147483648", None),
    ]


def test_calendar_fields_over_leap_years(cluster_like):
    start = date(2023, 12, 25)
    expected = [
        calendar_row(offset + 1, start + timedelta(offset)) for offset in range(800)
    ]
    assert sorted(rows_of(build_calendar(cluster_like, start, 800))) == expected


def test_hour_start_ignores_session_timezone_dst_gap(cluster_like):
    timestamp = literal(datetime(2025, 3, 9, 2, 45))
    assert rows_of(cluster_like.sql(f"SELECT {hour_start(timestamp)}")) == [
        (datetime(2025, 3, 9, 2),)
    ]


@pytest.mark.parametrize(
    "value",
    [
        None,
        -(2**63),
        1e-7,
        Decimal("0.125"),
        date(2026, 1, 1),
        "it's \\ ${env:HOME}\n🌟",
    ],
)
def test_literals_round_trip(spark, value):
    assert spark.range(1).selectExpr(literal(value)).first()[0] == value


def test_concat_matching_names_sorts_and_treats_null_as_false(spark):
    conditions = {"b": "true", "c": "NULL", "a": "true", "d": "false"}
    assert tuple(
        spark.range(1)
        .selectExpr(
            concat_matching_names(conditions), concat_matching_names({"a": "false"})
        )
        .first()
    ) == ("a,b", "")
