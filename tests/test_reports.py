"""Tests for reports, dashboard datasets and listings."""

import pytest

from tests.comparing import make_sql_check, query_name, rows_of
from tests.tables import create_df
from viewmart import Star
from viewmart.model import FACT_VIEW
from viewmart.reports import dashboard, listings, queries, sql, standard

ORDERED_CASES = [
    (queries.top_titles, sql.TOP_TITLES_SQL),
    (queries.user_ranking, sql.USER_RANKING_SQL),
    (queries.device_completion, sql.DEVICE_COMPLETION_SQL),
    (queries.monthly_audience, sql.MONTHLY_AUDIENCE_SQL),
    (queries.genre_by_plan, sql.GENRE_BY_PLAN_SQL),
    (queries.best_rated_titles, sql.BEST_RATED_TITLES_SQL),
    (queries.above_average_users, sql.ABOVE_AVERAGE_USERS_SQL),
    (queries.content_mix, sql.CONTENT_MIX_SQL),
    (queries.top_titles_series, sql.TOP_TITLES_SERIES_SQL),
    (queries.monthly_minutes_series, sql.MONTHLY_MINUTES_SERIES_SQL),
    (queries.device_views, sql.DEVICE_VIEWS_SQL),
    (queries.device_completion_series, sql.DEVICE_COMPLETION_SERIES_SQL),
    (queries.genre_views, sql.GENRE_VIEWS_SQL),
    (queries.best_rated_table, sql.BEST_RATED_TABLE_SQL),
    (queries.table_row_counts, sql.TABLE_ROW_COUNTS_SQL),
]

UNORDERED_CASES = [
    (queries.top_user_per_plan, sql.TOP_USER_PER_PLAN_SQL),
    (queries.weekend_split, sql.WEEKEND_SPLIT_SQL),
    (queries.kpi_totals, sql.KPI_TOTALS_SQL),
    (queries.kpi_top_title, sql.KPI_TOP_TITLE_SQL),
    (queries.kpi_top_user, sql.KPI_TOP_USER_SQL),
    (queries.weekend_views, sql.WEEKEND_VIEWS_SQL),
    (queries.list_genres, sql.LIST_GENRES_SQL),
    (queries.titles_in_genre, sql.TITLES_IN_GENRE_SQL),
    (queries.list_users, sql.LIST_USERS_SQL),
    (queries.list_devices, sql.LIST_DEVICES_SQL),
    (queries.read_star, sql.VIEWING_HISTORY_SQL),
]


@pytest.mark.parametrize(("query", "statement"), ORDERED_CASES, ids=query_name)
def test_matches_sql_in_order(on_every_input, query, statement):
    on_every_input(make_sql_check(query, statement, ordered=True))


@pytest.mark.parametrize(("query", "statement"), UNORDERED_CASES, ids=query_name)
def test_matches_sql(on_every_input, query, statement):
    on_every_input(make_sql_check(query, statement))


def test_rankings_group_by_id_and_break_ties_by_lowest_id(hand_star):
    assert rows_of(standard.top_titles(hand_star, k=2)) == [
        (1, "Alfa", "Ação", 3),
        (2, "Alfa", "Drama", 2),
    ]
    assert sorted(rows_of(standard.top_user_per_plan(hand_star))) == [
        ("basico", 4, "Teo", 60),
        ("free", 1, "Lia", 120),
        ("premium", 2, "Lia", 90),
    ]


def test_ties_leave_rank_gaps_and_respect_top_k_limit(hand_star):
    assert [row.user_rank for row in standard.user_ranking(hand_star).collect()] == [
        1,
        2,
        2,
        4,
    ]
    assert [row.user_id for row in standard.user_ranking(hand_star, k=2).collect()] == [
        1,
        2,
    ]


def test_devices_are_grouped_by_type_and_empty_groups_are_omitted(hand_star):
    assert rows_of(standard.device_completion(hand_star)) == [
        ("Celular", 5, 40.0),
        ("Console", 2, 0.0),
    ]
    assert rows_of(standard.monthly_audience(hand_star)) == [
        (2025, 12, 1, 100),
        (2026, 1, 4, 200),
        (2026, 4, 2, 60),
    ]


def test_min_ratings_is_inclusive_and_ignores_null_ratings(hand_star):
    for min_ratings in (2, 3):
        assert rows_of(standard.best_rated_titles(hand_star, min_ratings)) == [
            (1, "Alfa", 3, 4.33)
        ]


def test_average_rating_rounds_half_up(spark, hand_star):
    views_df = create_df(
        spark, FACT_VIEW, [(n, 1, 1, 1, 1, 5, 0, 2 if n == 0 else 1) for n in range(40)]
    )
    star = Star.of(fact_view=views_df, dim_title=hand_star.dim_title)
    assert standard.best_rated_titles(star).first().avg_rating == 1.03


def test_average_excludes_users_without_views(hand_star):
    assert rows_of(standard.above_average_users(hand_star)) == [(1, "Lia", 120)]


def test_weekend_split_and_headline_kpis(hand_star):
    periods = sorted(rows_of(standard.weekend_split(hand_star)))
    assert periods == [("Dia de semana", 4, 55.0), ("Fim de semana", 3, 46.7)]
    assert rows_of(
        dashboard.get_headline_kpis(dashboard.build_dashboard_entries(hand_star))
    ) == [(7, 6, 28.6, "Alfa", 3)]


def test_titles_in_genre_sorts_accented_titles_last(hand_star):
    titles_df = listings.titles_in_genre(hand_star, "Ação").orderBy("position")
    assert [row.title for row in titles_df.collect()] == ["Alfa", "Zeta", "Último"]


def test_read_star_registers_sql_views(spark, hand_folder):
    session = spark.newSession()
    queries.read_star(session, hand_folder)
    assert (
        session.sql(
            "SELECT * FROM fact_view JOIN dim_user USING (user_id) WHERE plan = 'free'"
        ).count()
        == 2
    )
