"""Tests for sampling weights, sample distributions and reproducibility."""

from collections import Counter
from itertools import accumulate, cycle

import numpy as np
import pytest

from tests.comparing import make_sql_check, fetch_rows, query_name, rows_of
from tests.tables import create_df
from viewmart import Star, open_star
from viewmart.model import STAR_TABLES
from viewmart.operators import draws
from viewmart.sampling import queries, sql, weights

WEIGHT_CASES = [
    (queries.rank_weights, sql.RANK_WEIGHTS_SQL),
    (queries.calendar_weights, sql.CALENDAR_WEIGHTS_SQL),
]


def kolmogorov_distance(samples: list, weight_by_key: dict) -> float:
    """Return the Kolmogorov distance between the sample distribution and the normalized weights."""
    counts = Counter(samples)
    keys = sorted(weight_by_key)
    total = sum(weight_by_key.values())
    assert set(counts) <= {key for key in keys if weight_by_key[key] > 0}
    return max(
        map(
            abs,
            accumulate(
                counts[key] / len(samples) - weight_by_key[key] / total for key in keys
            ),
        )
    )


def repartition_star(star: Star) -> Star:
    return Star.of(
        **{table.name: star.table(table).repartition(5) for table in STAR_TABLES}
    )


@pytest.mark.parametrize(("query", "statement"), WEIGHT_CASES, ids=query_name)
def test_matches_sql(on_every_input, query, statement):
    on_every_input(make_sql_check(query, statement))


def test_seeded_shuffle_is_permutation_uncorrelated_with_ids_and_other_seeds(
    spark, small_folder
):
    ids, ranks, title_weights = zip(
        *sorted(rows_of(queries.seeded_shuffle(spark, small_folder)))
    )
    reseeded_df = weights.title_weights(
        open_star(spark, small_folder).dim_title, seed=43
    )
    reseeded_ranks = [rank for _, rank, _ in sorted(rows_of(reseeded_df))]
    assert sorted(ranks) == list(range(1, len(ids) + 1))
    assert list(title_weights) == [1 / rank for rank in ranks]
    for other_ranks in (range(len(ids)), reseeded_ranks):
        assert abs(np.corrcoef(ranks, other_ranks)[0, 1]) < 4 / len(ids) ** 0.5


def test_views_are_sampled_in_proportion_to_minutes_watched(on_every_input):
    def check(spark, folder):
        sample_rows = sorted(rows_of(queries.weighted_sample(spark, folder)))
        views = fetch_rows(
            folder, "SELECT view_id, user_id, title_id, minutes_watched FROM fact_view"
        )
        assert [row[0] for row in sample_rows] == (list(range(1, 651)) if views else [])
        assert {row[1:] for row in sample_rows} <= set(views)
        for column_index, column in (
            ((1, "view_id"), (4, "minutes_watched")) if views else ()
        ):
            minutes_by_key = dict(
                fetch_rows(
                    folder,
                    f"SELECT {column}, sum(minutes_watched) FROM fact_view GROUP BY 1",
                )
            )
            assert (
                kolmogorov_distance(
                    [row[column_index] for row in sample_rows], minutes_by_key
                )
                < 0.08
            )

    on_every_input(check)


def test_sampling_respects_fractional_weights_within_and_across_buckets(spark):
    weight_by_key = {key: (0.0, 0.001, 0.25, 2.5)[key % 4] for key in range(200_000)}
    df = create_df(
        spark,
        "key bigint, share double",
        [*weight_by_key.items(), (-1, None), (-2, -3.0)],
    )
    samples = [
        key % 4
        for _, key, _ in rows_of(
            draws.weighted_sample(df, "key", "share", 2000, seed=1)
        )
    ]
    assert len(samples) == 2000
    assert (
        kolmogorov_distance(samples, {key: weight_by_key[key] for key in range(4)})
        < 0.02
    )


def test_combinations_sample_each_dimension_independently_by_weight(on_every_input):
    def check(spark, folder):
        sample_rows = sorted(rows_of(queries.sample_combinations(spark, folder)))
        [(n,)] = fetch_rows(folder, "SELECT count(*) FROM fact_view")
        assert [row[0] for row in sample_rows] == list(range(1, n + 1))
        if not n:
            return
        _, users, titles, title_ranks, devices, days = zip(*sample_rows)
        device_ids = [
            key
            for (key,) in fetch_rows(
                folder, "SELECT device_id FROM dim_device ORDER BY 1"
            )
        ]
        rank_by_title = {
            key: rank for key, rank, _ in rows_of(queries.seeded_shuffle(spark, folder))
        }
        assert [rank_by_title[title] for title in titles] == list(title_ranks)
        for samples, weight_by_key in (
            (
                users,
                {
                    key: weight
                    for key, _, weight in fetch_rows(folder, sql.RANK_WEIGHTS_SQL)
                },
            ),
            (title_ranks, {rank: 1 / rank for rank in rank_by_title.values()}),
            (devices, dict(zip(device_ids, cycle((0.30, 0.32, 0.16, 0.14, 0.08))))),
            (
                days,
                {
                    key: weight
                    for key, _, weight in fetch_rows(folder, sql.CALENDAR_WEIGHTS_SQL)
                },
            ),
        ):
            assert kolmogorov_distance(samples, weight_by_key) < 2 / n**0.5
        dense_ranks = [
            np.unique(samples, return_inverse=True)[1]
            for samples in (users, title_ranks, devices, days)
        ]
        assert np.abs(np.corrcoef(dense_ranks) - np.eye(4)).max() < 4 / n**0.5

    on_every_input(check)


def test_empty_dimension_produces_no_combinations(hand_star):
    tables = {table.name: hand_star.table(table) for table in STAR_TABLES}
    tables["dim_device"] = hand_star.dim_device.limit(0)
    assert weights.sample_view_keys(Star.of(**tables), 10).isEmpty()


@pytest.mark.parametrize(
    "draw",
    [
        weights.sample_views,
        lambda star: weights.sample_view_keys(star, 500),
        lambda star: weights.title_weights(star.dim_title),
    ],
    ids=["views", "combinations", "shuffle"],
)
def test_sampling_is_independent_of_partitioning(
    spark, cluster_like, tiny_folder, draw
):
    expected_df = draw(open_star(spark, tiny_folder))
    actual_df = draw(repartition_star(open_star(cluster_like, tiny_folder)))
    assert sorted(rows_of(expected_df)) == sorted(rows_of(actual_df))


@pytest.mark.parametrize("magnitude", [1e-30, 1e30])
def test_sampling_is_proportional_for_extreme_weight_magnitudes(spark, magnitude):
    df = create_df(
        spark, "id bigint, weight double", [(1, magnitude), (2, 3 * magnitude)]
    )
    sample_counts = Counter(
        row.id
        for row in draws.weighted_sample(df, "id", "weight", 2000, seed=1).collect()
    )
    assert sample_counts.total() == 2000 and sample_counts[1] == pytest.approx(
        500, abs=80
    )
