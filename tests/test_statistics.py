"""Tests for bootstrap confidence intervals, survival curves and raked weights."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import (
    make_sql_check,
    assert_matches_sql,
    assert_same_rows,
    fetch_rows,
    rows_of,
)
from tests.tables import create_df
from viewmart.model import FACT_VIEW
from viewmart.models import queries, sql
from viewmart.models.intervals import rating_intervals
from viewmart.models.survival import estimate_survival_curves
from viewmart.operators.bootstrap import bootstrap_ratio_intervals
from viewmart.operators.raking import rake
from viewmart.sampling import queries as sampling
from viewmart.sampling.sql import RAKED_WEIGHTS_SQL

STANDARD_ERRORS_SQL = """
WITH viewers AS (
    SELECT device_type, count(*) AS views, sum(completed) AS completed,
        100 * sum(sum(completed)) OVER same_type / sum(count(*)) OVER same_type AS rate
    FROM fact_view JOIN dim_device USING (device_id) GROUP BY device_type, user_id
    WINDOW same_type AS (PARTITION BY device_type)
)
SELECT device_type, sqrt(sum((100 * completed - rate * views) ** 2)) / sum(views)
FROM viewers GROUP BY ALL HAVING count(*) >= 500 AND max(views) <= 0.05 * sum(views)
"""


def test_completion_intervals_match_exact_rates_and_clustered_standard_errors(
    on_every_input, small_folder
):
    def check(session, folder):
        result = queries.completion_intervals(session, folder).toArrow()
        assert_matches_sql(
            result.drop_columns(["low_pct", "high_pct"]),
            sql.COMPLETION_BY_DEVICE_SQL,
            folder,
        )
        intervals = {row[0]: row[3:] for row in rows_of(result)}
        for device_type, std_error in fetch_rows(folder, STANDARD_ERRORS_SQL):
            rate, *bounds = intervals[device_type]
            assert bounds == pytest.approx(
                [rate - 1.96 * std_error, rate + 1.96 * std_error], abs=std_error / 2
            )

    assert len(fetch_rows(small_folder, STANDARD_ERRORS_SQL)) >= 2
    on_every_input(check)


def test_top_rated_title_intervals_contain_exact_means(on_every_input):
    def check(session, folder):
        result = queries.rating_intervals(session, folder).toArrow()
        assert_matches_sql(
            result.drop_columns(["low_rating", "high_rating"]),
            sql.BEST_RATED_MEANS_SQL,
            folder,
        )
        assert all(
            1 <= low <= mean <= high <= 5 for *_, mean, low, high in rows_of(result)
        )

    on_every_input(check)


def test_rating_interval_is_wider_when_one_user_dominates(spark, hand_star):
    balanced_title_id, skewed_title_id = sorted(
        row.title_id for row in hand_star.dim_title.collect()
    )[:2]
    ratings = [(user, balanced_title_id, 5 if user < 200 else 2) for user in range(400)]
    ratings += [(0, skewed_title_id, 5)] * 200 + [
        (user, skewed_title_id, 2) for user in range(200, 400)
    ]
    views = [
        (view_id, user, title, 1, 1, 30, 1, rating)
        for view_id, (user, title, rating) in enumerate(ratings)
    ]
    balanced, skewed = sorted(
        rating_intervals(
            hand_star.with_views(create_df(spark, FACT_VIEW, views))
        ).collect()
    )
    assert (balanced.raters, skewed.raters) == (
        400,
        201,
    ) and balanced.avg_rating == skewed.avg_rating == 3.5
    margin = 1.96 * 1.5 / 400**0.5
    assert (balanced.low_rating, balanced.high_rating) == pytest.approx(
        (3.5 - margin, 3.5 + margin), abs=0.03
    )
    assert skewed.low_rating == 2 and skewed.high_rating > 4


def test_bootstrap_intervals_have_95_percent_coverage_regardless_of_partitioning(
    spark, cluster_like
):
    rng = np.random.default_rng(0)
    views = rng.integers(1, 6, 300 * 400)
    units = pa.table({"trial": np.arange(len(views)) % 300, "views": views})
    units = units.append_column(
        "completed", [rng.binomial(views, rng.beta(0.3, 0.7, len(views)))]
    )
    intervals = rows_of(
        bootstrap_ratio_intervals(
            spark.createDataFrame(units), ["trial"], "completed", "views"
        )
    )
    assert np.mean([low < 0.3 < high for *_, low, high in intervals]) == pytest.approx(
        0.95, abs=0.03
    )
    reordered = (
        cluster_like.createDataFrame(units[::-1]).filter("trial < 9").repartition(7)
    )
    assert set(
        rows_of(bootstrap_ratio_intervals(reordered, ["trial"], "completed", "views"))
    ) < set(intervals)
    assert set(
        rows_of(
            bootstrap_ratio_intervals(
                reordered, ["trial"], "completed", "views", seed=1
            )
        )
    ).isdisjoint(intervals)


def test_single_unit_gives_zero_width_interval(spark):
    unit = create_df(spark, "completed int, views int", [(1, 3)])
    assert rows_of(bootstrap_ratio_intervals(unit, [], "100 * completed", "views")) == [
        (1, 3, 100 / 3, 100 / 3, 100 / 3)
    ]


def test_survival_matches_reference_sql(on_every_input):
    on_every_input(make_sql_check(queries.viewer_survival, sql.VIEWER_SURVIVAL_SQL))


def test_survival_curves_match_published_remission_trial(spark):
    # Weeks in remission from Freireich et al. (1963); negative values mark censored observations.
    arms = {
        "treated": [
            6,
            6,
            6,
            -6,
            7,
            -9,
            10,
            -10,
            -11,
            13,
            16,
            -17,
            -19,
            -20,
            22,
            23,
            -25,
            -32,
            -32,
            -34,
            -35,
        ],
        "placebo": [
            1,
            1,
            2,
            2,
            3,
            4,
            4,
            5,
            5,
            8,
            8,
            8,
            8,
            11,
            11,
            12,
            12,
            15,
            17,
            22,
            23,
        ],
    }
    counts = [
        (arm, week, times.count(week), times.count(-week))
        for arm, times in arms.items()
        for week in set(map(abs, times))
    ]
    counts_df = create_df(
        spark, "arm string, tenure_days int, lapsed bigint, censored bigint", counts
    )
    curves = {
        (row.arm, row.tenure_days): row
        for row in estimate_survival_curves(counts_df, "arm").collect()
    }
    assert [curves["treated", week].survival for week in (6, 10, 23)] == pytest.approx(
        [0.857, 0.753, 0.448], abs=5e-4
    )
    assert curves["placebo", 23].survival == 0
    assert {round(row.logrank_chi2, 2) for row in curves.values()} == {16.79}
    assert {
        row.logrank_chi2
        for row in estimate_survival_curves(
            counts_df.filter("arm = 'treated'"), "arm"
        ).collect()
    } == {None}


def test_raked_weights_match_reference_sql(on_every_input):
    on_every_input(make_sql_check(sampling.rake_weights, RAKED_WEIGHTS_SQL))


def test_raking_matches_margins_and_local_and_distributed_weights_agree(spark):
    variable_exprs = "id % 3 AS plan", "if(id < 9, -1, pmod(hash(id), 5)) AS age"
    df = spark.range(3000).selectExpr(
        "id", *variable_exprs, "pmod(hash(-id), 9) < age * plan + age + 1 AS seen"
    )
    population = df.filter("age >= 0").collect()
    weighted = rake(df, ["plan", "age"], "seen", key="id", rounds=20)
    for variable in ("plan", "age"):
        margin = dict(weighted.groupBy(variable).sum("weight").collect())
        assert margin == pytest.approx(
            Counter(row[variable] for row in population), rel=1e-9
        )
    results = (
        rake(df, ["plan", "age"], "seen", key="id", rounds=2, max_local_cells=limit)
        for limit in (0, 99)
    )
    assert_same_rows(*map(rows_of, results))
