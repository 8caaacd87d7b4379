"""Tests for data quality rules, row validation and plausibility checks."""

from datetime import date

import pytest

from tests.comparing import make_sql_check, fetch_rows, query_name, rows_of
from tests.tables import calendar_row, create_df
from viewmart.model import DIM_DATE, EXPORTS, FACT_VIEW
from viewmart.quality import queries, sql
from viewmart.quality.screening import ValidationResult, validate_lines

CHECK_CASES = [
    (queries.check_not_null, sql.CHECK_NOT_NULL_SQL),
    (queries.check_domains, sql.CHECK_DOMAINS_SQL),
    (queries.check_unique, sql.CHECK_UNIQUE_SQL),
    (queries.check_foreign_keys, sql.CHECK_FOREIGN_KEYS_SQL),
    (queries.audit_star, sql.AUDIT_STAR_SQL),
]
FINDING_CASES = [
    (queries.implausible_views, sql.IMPLAUSIBLE_VIEWS_SQL),
    (queries.unused_dimension_rows, sql.UNUSED_DIMENSION_ROWS_SQL),
]


@pytest.mark.parametrize(
    ("query", "statement"), CHECK_CASES + FINDING_CASES, ids=query_name
)
def test_matches_sql(on_every_input, query, statement):
    on_every_input(make_sql_check(query, statement))


def test_dirty_dataset_has_violations_for_every_check(rough_folder):
    for _, statement in CHECK_CASES:
        assert any(row[-1] for row in fetch_rows(rough_folder, statement))


def reasons_by_line(result: ValidationResult) -> dict[int, str]:
    valid_df = result.passed.selectExpr("line_id", "'' AS failed_rules")
    return dict(
        sorted(rows_of(valid_df.union(result.refused.select(valid_df.columns))))
    )


def test_invalid_row_reports_all_failed_rules_and_does_not_reserve_its_id(
    spark, hand_star
):
    rows = [
        (1, 50, 99, None, 1, 1, -1, 0, 6),
        (2, 50, 1, 1, 1, 1, 0, 0, None),
        (3, 50, 2, 2, 2, 2, 9, 1, 5),
        (4, 51, 1, 1, 1, 1, 0, 0, None),
    ]
    result = validate_lines(
        create_df(spark, EXPORTS[FACT_VIEW], rows), FACT_VIEW, hand_star.table
    )
    assert reasons_by_line(result) == {
        1: "domain:minutes_watched,domain:rating,null:title_id,reference:user_id",
        2: "",
        3: "unique:view_id",
        4: "",
    }


def test_row_with_duplicate_id_still_counts_toward_date_uniqueness(spark, hand_star):
    days = [
        (1, date(2026, 1, 1)),
        (1, date(2026, 1, 2)),
        (2, date(2026, 1, 2)),
        (1, date(2026, 1, 1)),
    ]
    rows = [(line_id, *calendar_row(*day)) for line_id, day in enumerate(days)]
    result = validate_lines(
        create_df(spark, EXPORTS[DIM_DATE], rows), DIM_DATE, hand_star.table
    )
    assert list(reasons_by_line(result).values()) == [
        "",
        "unique:date_id",
        "unique:full_date",
        "unique:date_id,unique:full_date",
    ]
