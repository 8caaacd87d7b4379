"""Model tests: compare exact fits with SQL or NumPy, and check predictions for holdout accuracy and data leakage."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import (
    make_sql_check,
    assert_same_rows,
    fetch_rows,
    query_name,
    rows_of,
)
from tests.tables import HANDWRITTEN_ROWS, calendar_row, create_df, write_input_tables
from viewmart import Star, open_star
from viewmart.model import DIM_DATE, DIM_TITLE, DIM_USER, FACT_VIEW
from viewmart.models import churn, completion, curves, queries, ratings, segments, sql

EXACT_CASES = [
    (queries.adjusted_title_ratings, sql.ADJUSTED_TITLE_RATINGS_SQL),
    (queries.popularity_curve_fit, sql.POPULARITY_CURVE_FIT_SQL),
]

VIEWS_SUBQUERY = """(
    SELECT *, max(full_date) OVER () - full_date AS days_ago
    FROM fact_view JOIN dim_user USING (user_id) JOIN dim_title USING (title_id)
    JOIN dim_device USING (device_id) JOIN dim_date USING (date_id)
)"""


def area_under_curve(rows: list[tuple]) -> float:
    """Compute ROC AUC for rows whose last two fields are a binary label and a predicted probability."""
    labels = np.array([row[-2] for row in rows])
    ranks = pd.Series([row[-1] for row in rows]).rank()
    return (ranks[labels == 1].mean() - (labels.sum() + 1) / 2) / (labels == 0).sum()


@pytest.mark.parametrize(("query", "statement"), EXACT_CASES, ids=query_name)
def test_matches_sql(on_every_input, query, statement):
    on_every_input(make_sql_check(query, statement))


def test_trend_fit_matches_least_squares(on_every_input):
    def check(spark, folder):
        days = fetch_rows(
            folder,
            "SELECT date_id, 1, full_date - min(full_date) OVER (), is_weekend FROM dim_date",
        )
        from_clause = (
            "fact_view JOIN dim_user USING (user_id) JOIN dim_date USING (date_id)"
        )
        counts = Counter(fetch_rows(folder, f"SELECT plan, date_id FROM {from_clause}"))
        expected = []
        for plan in {plan for plan, _ in counts}:
            views = np.array([counts[plan, day[0]] for day in days])
            coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(
                [day[1:] for day in days], views
            )
            expected.append(
                (
                    plan,
                    *coefficients.tolist(),
                    1 - residual_sum_squares / (len(views) * views.var()),
                )
            )
        assert_same_rows(rows_of(queries.audience_trend_fit(spark, folder)), expected)

    on_every_input(check)


def test_trend_fit_is_null_without_a_unique_solution(spark, tmp_path):
    two_days = [calendar_row(2, date(2026, 1, 2)), calendar_row(3, date(2026, 1, 3))]
    fits_df = queries.audience_trend_fit(
        spark, write_input_tables(tmp_path, HANDWRITTEN_ROWS | {DIM_DATE: two_days})
    )
    assert sorted(rows_of(fits_df)) == [
        ("free", None, None, None, None),
        ("premium", None, None, None, None),
    ]


def test_predicted_ratings_outperform_mean_baseline(on_every_input):
    def check(spark, folder):
        rows = rows_of(queries.predict_ratings(spark, folder))
        holdout_sql = f"SELECT view_id, user_id, title_id, rating FROM {VIEWS_SUBQUERY} WHERE days_ago < 90 AND rating > 0"
        assert sorted(row[:4] for row in rows) == sorted(
            fetch_rows(folder, holdout_sql)
        )
        assert all(1 <= row[4] <= 5 for row in rows)
        if len(rows) >= 1000:
            [(train_mean,)] = fetch_rows(
                folder, f"SELECT avg(rating) FROM {VIEWS_SUBQUERY} WHERE days_ago >= 90"
            )
            *_, actual, predicted = zip(*rows)
            assert math.dist(actual, predicted) < 0.82 * math.dist(
                actual, [train_mean] * len(rows)
            )

    on_every_input(check)


def test_completion_probabilities_meet_auc_and_calibration_thresholds(on_every_input):
    def check(spark, folder):
        rows = rows_of(queries.predict_completion(spark, folder))
        holdout_sql = (
            f"SELECT view_id, completed FROM {VIEWS_SUBQUERY} WHERE days_ago < 90"
        )
        assert sorted(row[:2] for row in rows) == sorted(
            fetch_rows(folder, holdout_sql)
        )
        assert all(0 <= row[2] <= 1 for row in rows)
        if len(rows) >= 1000:
            assert area_under_curve(rows) > 0.7
            assert (
                abs(
                    np.mean(
                        [probability - completed for _, completed, probability in rows]
                    )
                )
                < 0.02
            )

    on_every_input(check)


def test_churn_probabilities_meet_auc_threshold(on_every_input):
    labels_sql = f"""
        SELECT user_id, (min(days_ago) >= 90)::INT FROM {VIEWS_SUBQUERY}
        GROUP BY 1 HAVING bool_or(days_ago BETWEEN 90 AND 179) ORDER BY 1"""

    def check(spark, folder):
        rows = rows_of(queries.predict_churn(spark, folder))
        assert sorted(row[:2] for row in rows) == fetch_rows(folder, labels_sql)
        assert all(0 <= row[2] <= 1 for row in rows)
        assert len(rows) < 1000 or area_under_curve(rows) > 0.72

    on_every_input(check)


def test_churn_predicts_base_rate_for_identical_features(spark, tmp_path):
    days = [
        calendar_row(period, date(2025, 1, 1) + timedelta(90 * period))
        for period in range(3)
    ]
    user_periods = [(1, 0), (2, 0), (1, 1), (1, 2)]
    views = [
        (i, user, 1, 1, period, 5, 0, None)
        for i, (user, period) in enumerate(user_periods)
    ]
    folder = write_input_tables(
        tmp_path, HANDWRITTEN_ROWS | {DIM_DATE: days, FACT_VIEW: views}
    )
    assert rows_of(queries.predict_churn(spark, folder)) == [(1, 0, pytest.approx(0.5))]


def test_recommendations_match_brute_force_and_outperform_popularity_baseline(
    on_every_input,
):
    def check(spark, folder):
        holdout_pairs = set(
            fetch_rows(
                folder,
                f"SELECT user_id, title_id FROM {VIEWS_SUBQUERY} WHERE days_ago < 90",
            )
        )
        train_rows = fetch_rows(
            folder,
            f"SELECT DISTINCT user_id, title_id, genre FROM {VIEWS_SUBQUERY} WHERE days_ago >= 90",
        )
        titles_by_user = defaultdict(set)
        for user, title, _ in train_rows:
            titles_by_user[user].add(title)
        genre_by_title = {title: genre for _, title, genre in train_rows}
        title_counts = Counter(row[1] for row in train_rows)
        genre_counts = Counter(row[2] for row in train_rows)

        expected, baseline_pairs = [], set()
        for user, seen in titles_by_user.items():
            user_genre_counts, unseen = Counter(
                genre_by_title[title] for title in seen
            ), sorted(set(title_counts) - seen)
            scores = {
                t: (
                    user_genre_counts[genre_by_title[t]]
                    / genre_counts[genre_by_title[t]]
                    + 10 / len(train_rows)
                )
                * title_counts[t]
                for t in unseen
            }
            top_titles = sorted(unseen, key=scores.get, reverse=True)[:10]
            expected += [
                (user, rank, title, scores[title])
                for rank, title in enumerate(top_titles, 1)
            ]
            baseline_pairs |= {
                (user, title)
                for title in sorted(unseen, key=title_counts.get, reverse=True)[:10]
            }

        rows = rows_of(queries.recommend_titles(spark, folder))
        assert_same_rows(rows, expected)
        assert len(titles_by_user) < 1000 or len(
            {(row[0], row[2]) for row in rows} & holdout_pairs
        ) > 1.3 * len(baseline_pairs & holdout_pairs)

    on_every_input(check)


def test_forecast_outperforms_mean_baseline(on_every_input):
    daily_views_sql = """
        SELECT full_date, count(view_id), max(full_date) FILTER (count(view_id) > 0) OVER () - full_date AS days_ago
        FROM dim_date LEFT JOIN fact_view USING (date_id) GROUP BY 1 QUALIFY days_ago BETWEEN 0 AND 55 ORDER BY 1"""

    def check(spark, folder):
        rows = sorted(rows_of(queries.forecast_daily_views(spark, folder)))
        days = fetch_rows(folder, daily_views_sql)
        assert [row[:2] for row in rows] == [day[:2] for day in days if day[2] < 28]
        assert all(0 <= row[2] < math.inf for row in rows)
        if sum(row[1] for row in rows) >= 2000:
            baseline = np.mean([views for _, views, days_ago in days if days_ago >= 28])
            assert sum(abs(row[2] - row[1]) for row in rows) < 0.6 * sum(
                abs(baseline - row[1]) for row in rows
            )

    on_every_input(check)


@pytest.mark.parametrize(
    ("predict", "days", "changes"),
    [
        (
            ratings.predict_ratings,
            90,
            {
                "rating": "6 - rating",
                "completed": "1 - completed",
                "minutes_watched": "1",
            },
        ),
        (
            completion.predict_completion,
            90,
            {"rating": "1", "completed": "1 - completed", "minutes_watched": "1"},
        ),
        (churn.predict_churn, 90, {"user_id": "{user}"}),
        (curves.forecast_daily_views, 28, {"date_id": "{last_day}"}),
    ],
    ids=["ratings", "completion", "churn", "forecast"],
)
def test_predictions_are_independent_of_holdout_and_partitioning(
    spark, cluster_like, tiny_folder, predict, days, changes
):
    holdout_date_ids = [
        key
        for (key,) in fetch_rows(
            tiny_folder,
            f"SELECT DISTINCT date_id FROM {VIEWS_SUBQUERY} WHERE days_ago < {days}",
        )
    ]
    [(user, last_day)] = fetch_rows(
        tiny_folder,
        f"SELECT min(user_id), min(date_id) FROM {VIEWS_SUBQUERY} WHERE days_ago = 0",
    )
    star = open_star(cluster_like, tiny_folder)
    in_holdout = F.col("date_id").isin(holdout_date_ids)
    perturbed_columns = {
        name: F.when(
            in_holdout, F.expr(template.format(user=user, last_day=last_day))
        ).otherwise(F.col(name))
        for name, template in changes.items()
    }
    perturbed_star = star.with_views(
        star.fact_view.withColumns(perturbed_columns).repartition(3)
    )
    expected = {
        row[0]: row[-1] for row in rows_of(predict(open_star(spark, tiny_folder)))
    }
    actual = {row[0]: row[-1] for row in rows_of(predict(perturbed_star))}
    assert expected and actual == pytest.approx(expected, abs=1e-9)


def test_segments_cluster_genre_distributions_with_low_inertia(on_every_input):
    def check(spark, folder):
        rows = sorted(rows_of(queries.viewer_segments(spark, folder)))
        views = fetch_rows(
            folder,
            "SELECT user_id, genre FROM fact_view JOIN dim_title USING (title_id)",
        )
        assert [row[:2] for row in rows] == sorted(
            Counter(user for user, _ in views).items()
        )
        if views:
            genre_shares = pd.crosstab(*map(pd.Series, zip(*views)), normalize="index")
            labels = [row[2] for row in rows]
            assert set(labels) == set(range(6))
            assert len(set(zip(map(tuple, genre_shares.values), labels))) == len(
                genre_shares.drop_duplicates()
            )
            inertia = (
                (
                    genre_shares
                    - genre_shares.groupby(np.array(labels)).transform("mean")
                )
                ** 2
            ).values.sum()
            assert (
                inertia < 0.6 * ((genre_shares - genre_shares.mean()) ** 2).values.sum()
            )

    on_every_input(check)


@pytest.mark.parametrize("different_mixes", [2, 6])
def test_segment_count_matches_distinct_genre_distributions(
    spark, hand_star, different_mixes
):
    user_title_pairs = [
        (user, title)
        for user in range(30)
        for title in [1] * 40 + [2] * min(user, different_mixes - 1)
    ]
    views_df = create_df(
        spark,
        FACT_VIEW,
        [
            (i, user, title, 1, 1, 5, 0, None)
            for i, (user, title) in enumerate(user_title_pairs)
        ],
    )
    assert (
        segments.viewer_segments(hand_star.with_views(views_df))
        .select("segment")
        .distinct()
        .count()
        == different_mixes
    )


def test_segments_stay_distinct_despite_genre_hash_collisions(spark):
    titles_df = create_df(
        spark,
        DIM_TITLE,
        [(i, "", "filme", f"genre {i}", 2020, 90, "L") for i in range(3000)],
    )
    colliding_df = titles_df.where(
        "genre > 'genre 3' AND pmod(hash(genre), 64) = 0"
    ).limit(6)
    views_df = colliding_df.selectExpr(
        "title_id",
        *(f"title_id AS {name}" for name in FACT_VIEW.columns if name != "title_id"),
    )
    rows = rows_of(
        segments.viewer_segments(Star.of(dim_title=titles_df, fact_view=views_df))
    )
    assert sorted(segment for _, _, segment in rows) == list(range(6))


def test_segments_handle_more_genres_than_viewers(spark):
    titles_df = create_df(
        spark,
        DIM_TITLE,
        [(i, "", "filme", f"genre {i}", 2020, 90, "L") for i in range(600)],
    )
    views_df = create_df(
        spark, FACT_VIEW, [(i, i, 599 - i, 1, 1, 5, 0, None) for i in range(40)]
    )
    rows = rows_of(
        segments.viewer_segments(Star.of(dim_title=titles_df, fact_view=views_df))
    )
    assert len(rows) == 40 and {segment for _, _, segment in rows} == set(range(6))


def test_segments_are_independent_of_partitioning(spark, cluster_like, tiny_folder):
    default_rows, cluster_rows = (
        sorted(rows_of(queries.viewer_segments(session, tiny_folder)))
        for session in (spark, cluster_like)
    )
    assert default_rows == cluster_rows


def test_detect_shared_accounts_flags_only_anomalous_accounts(
    spark, empty_folder, tmp_path
):
    normal_views = [
        (user, day % 30 + 1, 1 + user % 2, day + 1)
        for user in range(1, 41)
        for day in range(30 + user)
    ]
    household_views = [
        (41, (day + 30 * person) % 120 + 1, person + 1, day + 1)
        for day in range(70)
        for person in range(4)
    ]
    unattended_views = [
        (42, 1 + loop % 2, 1, day + 1) for day in range(70) for loop in range(6)
    ]
    parallel_views = [(43, title, 1, 1) for title in range(1, 30)]
    normal_views += [
        (44, 1, 1, 1),
        (44, 31, 2, 1),
        (45, 1, 1, 1),
        *((46, 1, 1, day + 1) for day in range(13)),
    ]
    rows = HANDWRITTEN_ROWS | {
        DIM_USER: [
            (user, "", 30, "", "free", date(2025, 1, 1)) for user in range(1, 47)
        ],
        DIM_TITLE: [
            (i + 1, "", "filme", f"genre {i // 30}", 2020, 100, "L") for i in range(120)
        ],
        DIM_DATE: [
            calendar_row(day + 1, date(2025, 1, 1) + timedelta(day))
            for day in range(70)
        ],
        FACT_VIEW: [
            (i, *view, 100, 1, None)
            for i, view in enumerate(
                normal_views + household_views + unattended_views + parallel_views
            )
        ],
    }
    flagged_df = queries.detect_shared_accounts(
        spark, write_input_tables(tmp_path, rows)
    ).select("user_id", "reasons")
    assert dict(rows_of(flagged_df)) == {
        41: "several_people",
        42: "unattended_player",
        43: "parallel_playback",
    }
    assert queries.detect_shared_accounts(spark, empty_folder).isEmpty()
