"""Tests for DataFrame operators against brute-force implementations, with hot keys and multiple partitions."""

import random
from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.brute_force import components, nearest_by_jaccard, page_rank_scores
from tests.comparing import assert_same_rows, rows_of
from tests.tables import create_df
from viewmart.operators.combine import run_concurrently
from viewmart.operators.graph import connected_components, page_rank
from viewmart.operators.ordering import number_rows, running_totals, with_previous
from viewmart.operators.overlap import find_most_similar_items
from viewmart.operators.ranges import explode_range, fill_gaps
from viewmart.operators.skew import HotKeys, SkewProbe, lookup_join, with_group_minimum

SCHEMA = "id bigint, key bigint, value bigint"


@pytest.fixture(scope="module")
def skewed() -> list[tuple]:
    """Return shuffled rows where over half have key 7 and about a fifth have a null key."""
    rng = random.Random(1)
    keys = rng.choices([7, None, *range(60)], weights=[132, 48, *[1] * 60], k=2000)
    rows = [(3 * i, key, rng.randrange(50)) for i, key in enumerate(keys)]
    return rng.sample(rows, len(rows))


def test_hot_keys_are_detected_and_salted(cluster_like, skewed):
    df = create_df(cluster_like, SCHEMA, skewed)
    hot_keys = HotKeys.find(df, ["key"])
    assert {key for (key,) in rows_of(df.filter(hot_keys.condition).select("key"))} == {
        7,
        None,
    }
    max_group_size = (
        hot_keys.spread(df, "id")
        .groupBy(*hot_keys.shuffle_keys)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_group_size < len(skewed) / 16


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(cluster_like, skewed, how):
    df = create_df(cluster_like, SCHEMA, skewed)
    lookup_df = create_df(
        cluster_like,
        "key int, name string",
        [(None, "none"), *((key, str(key)) for key in range(30))],
    )
    assert_same_rows(
        rows_of(lookup_join(df, lookup_df, "key", how, spread_by="id")),
        rows_of(df.join(lookup_df, "key", how)),
    )


def test_group_minimum_spans_salt_buckets(cluster_like, skewed):
    min_id_by_key = {key: row_id for row_id, key, _ in sorted(skewed, reverse=True)}
    result_df = with_group_minimum(
        create_df(cluster_like, SCHEMA, skewed), ["key"], "id", "lowest", spread_by="id"
    )
    assert_same_rows(
        rows_of(result_df), [(*row, min_id_by_key[row[1]]) for row in skewed]
    )


@pytest.mark.parametrize("start", [1, 2**40])
def test_rows_are_numbered_across_range_partitions(cluster_like, skewed, start):
    numbered_df = number_rows(
        create_df(cluster_like, SCHEMA, skewed), [F.desc("value"), "id"], start=start
    )
    sorted_rows = sorted(skewed, key=lambda row: (-row[2], row[0]))
    assert_same_rows(
        rows_of(numbered_df),
        [(*row, row_number) for row_number, row in enumerate(sorted_rows, start)],
    )


@pytest.mark.parametrize("within", [[], ["key"]])
def test_running_totals_accumulate_across_range_partitions(
    cluster_like, skewed, within
):
    counts, sums, expected = Counter(), Counter(), []
    for row in sorted(skewed):
        group = row[1] if within else 0
        counts[group] += 1
        sums[group] += row[2]
        expected.append((*row, counts[group], sums[group]))
    result_df = running_totals(
        create_df(cluster_like, SCHEMA, skewed),
        ["id"],
        {"place": "1", "total": "value"},
        within,
    )
    assert_same_rows(rows_of(result_df), expected)


def test_with_previous_lags_values_for_hot_and_regular_keys(cluster_like, skewed):
    last_value_by_key, expected = {}, []
    for row in sorted(skewed):
        expected.append((*row, last_value_by_key.get(row[1])))
        last_value_by_key[row[1]] = row[2]
    result_df = with_previous(
        create_df(cluster_like, SCHEMA, skewed), "key", ["id"], {"before": "value"}
    )
    assert_same_rows(rows_of(result_df), expected)


def test_ranges_of_any_length_are_exploded(spark):
    ranges = [(1, 5, 4), (2, 3, 3), (3, -2, 10_000)]
    result_df = explode_range(
        create_df(spark, "id int, low bigint, high bigint", ranges),
        "low",
        "high",
        "n",
        row_key="id",
    )
    expected = [(key, n) for key, low, high in ranges for n in range(low, high + 1)]
    assert sorted(rows_of(result_df.select("id", "n"))) == expected


def test_gaps_are_filled_with_zeros(spark):
    monthly_df = create_df(
        spark,
        "month date, views bigint",
        [(date(2026, 2, 1), 4), (date(2025, 11, 1), 9)],
    )
    assert [
        views for _, views in sorted(rows_of(fill_gaps(monthly_df, "month", "month")))
    ] == [9, 0, 0, 4]


@pytest.mark.parametrize("iterations", [0, 7])
def test_page_rank_handles_dangling_nodes_and_hub(cluster_like, iterations):
    rng = random.Random(2)
    edges = {
        (rng.choice([0, rng.randrange(15)]), rng.randrange(25)): rng.randint(1, 9)
        for _ in range(60)
    }
    edges_df = create_df(
        cluster_like,
        "src bigint, dst bigint, weight bigint",
        [(*edge, edges[edge]) for edge in edges],
    )
    scores_df = page_rank(cluster_like.range(30), edges_df, iterations)
    assert_same_rows(rows_of(scores_df), page_rank_scores(range(30), edges, iterations))


def test_connected_components_handles_long_path_star_and_isolated_nodes(spark):
    edges = [
        *pairwise(range(400)),
        *((500, leaf) for leaf in range(450, 500)),
        (600, 600),
        (602, 601),
        (601, 602),
    ]
    result_df = connected_components(
        spark.range(610), create_df(spark, "src bigint, dst bigint", edges)
    )
    assert_same_rows(rows_of(result_df), components(range(610), edges))


@pytest.mark.parametrize(
    ("members_per_shard", "min_shared"), [(1000, 2), (9, 2), (1000, 1)]
)
def test_overlap_is_exact_with_high_degree_members_and_popular_items(
    cluster_like, members_per_shard, min_shared
):
    rng = random.Random(3)
    pairs = [
        (rng.randrange(90), rng.choice([0, 1, *rng.choices(range(150), k=4)]))
        for _ in range(700)
    ]
    pairs += [
        (high_degree_member, item)
        for high_degree_member in range(90, 96)
        for item in range(150)
        if rng.random() < 0.8
    ]
    members_by_item = defaultdict(set)
    for member, item in pairs:
        members_by_item[item].add(member)
    memberships_df = create_df(cluster_like, "member bigint, item bigint", pairs)
    result_df = find_most_similar_items(
        memberships_df,
        3,
        min_shared,
        members_per_shard=members_per_shard,
        items_per_band=25,
    )
    assert_same_rows(
        rows_of(result_df), nearest_by_jaccard(members_by_item, 3, min_shared)
    )


@pytest.mark.parametrize(("items", "steps_per_tile"), [(200, 50), (10, 1)])
def test_overlap_is_exact_with_cooccurring_popular_items_and_sharded_or_empty_tiles(
    cluster_like, items, steps_per_tile
):
    rng = random.Random(4)
    item_ids = [rng.randrange(-(2**63), 2**63) for _ in range(items)]
    members_by_item = defaultdict(set)
    for member in range(600):
        for item in [*item_ids[: rng.randrange(4)], *rng.sample(item_ids, 2)]:
            members_by_item[item].add(member)
    pairs = [
        (member, item)
        for item, members in members_by_item.items()
        for member in members
    ]
    memberships_df = create_df(
        cluster_like, "member bigint, item bigint", [*pairs, (1, None), (2, None)]
    )
    result_df = find_most_similar_items(
        memberships_df, 3, 2, steps_per_tile=steps_per_tile, members_per_shard=9
    )
    assert_same_rows(rows_of(result_df), nearest_by_jaccard(members_by_item, 3, 2))


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])


def test_shared_skew_probe_matches_per_column_hot_key_detection(cluster_like):
    df = cluster_like.range(900).selectExpr(
        "id", "if(id % 3 = 0, NULL, id) AS blank", "greatest(id, 400) AS common"
    )
    probe = SkewProbe(df, 900, df.columns)
    for column, hot_row_count in {"id": 0, "blank": 300, "common": 401}.items():
        hot_keys = HotKeys.find(probe, [column])
        assert (
            hot_keys == HotKeys.find(df, [column])
            and df.filter(hot_keys.condition).count() == hot_row_count
        )
