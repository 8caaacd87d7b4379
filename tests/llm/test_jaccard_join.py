import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, assert_same_rows, rows_of
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    apply_random_edits,
    create_df,
    random_text,
    stored,
    with_conflicting_columns,
)
from viewmart.llm import jaccard_join, queries, sql, voronoi
from viewmart.llm.components import find_component_roots
from viewmart.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    link_components,
    similar_pairs,
)


def shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(b" ".join(words[start : start + width]) for start in starts)


def brute_force_pairs(shingle_sets: dict, threshold_pct: int) -> list[tuple[int, int]]:
    return [
        (left, right)
        for (left, a), (right, b) in combinations(sorted(shingle_sets.items()), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)
    ]


def brute_force_clusters(
    rows: list[tuple], width: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left, right in brute_force_pairs(shingle_sets, threshold_pct):
        clusters.update(
            dict.fromkeys(merged := clusters[left] | clusters[right], merged)
        )
    return [
        (doc_id, len(shingle_sets[doc_id]), min(clusters[doc_id])) for doc_id, _ in rows
    ]


def make_adversarial_corpus() -> list[tuple]:
    """Build a near-duplicate cluster, a sliding-window chain, texts sharing a passage and short low-vocabulary texts."""
    base_text = random_text(1, 150)
    chain_words = random_text(2, 700).split()
    passage = random_text(3, 100)
    texts = [apply_random_edits(base_text, seed, seed % 7) for seed in range(120)]
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 500, 3)]
    texts += [
        f"{random_text(seed % 9, 10 * (seed % 9))} {apply_random_edits(passage, seed, seed % 2)}"
        for seed in range(90)
    ]
    texts += [random_text(seed, seed % 14, vocabulary=2) for seed in range(150)]
    return list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize("width, percent", [(4, 85), (2, 40)])
def test_components_match_brute_force_when_regions_split(
    cluster_like, monkeypatch, width, percent
):
    levels = []
    original_split = jaccard_join._split_regions
    monkeypatch.setattr(
        jaccard_join,
        "_split_regions",
        lambda *args: levels.append(args[1]) or original_split(*args),
    )
    result_df = link_components(
        create_df(cluster_like, make_adversarial_corpus()),
        JoinSettings(width, percent / 100, region_documents=30),
    )
    assert_same_rows(
        rows_of(result_df),
        brute_force_clusters(make_adversarial_corpus(), width, percent),
    )
    assert levels


def make_near_duplicates(num_copies: int) -> list[tuple]:
    """Generate copies of one text with up to seven words replaced from a short list, so that many edits recur."""
    rng = random.Random(7)
    base_words = random_text(6, 200).split()
    rows = []
    for doc_id in range(num_copies):
        replacements = {
            i: rng.choice(["a", "of", "the"])
            for i in rng.sample(range(200), doc_id % 8)
        }
        rows.append(
            (
                doc_id,
                " ".join(
                    replacements.get(i, word) for i, word in enumerate(base_words)
                ),
            )
        )
    return rows


def test_near_duplicates_not_matching_pivot_avoid_full_group_comparison(
    cluster_like, monkeypatch
):
    rows = make_near_duplicates(900)
    rows += [
        (1000 + doc_id, apply_random_edits(text, doc_id, 2))
        for doc_id, text in rows[::7]
    ]
    tiled_row_counts = []
    original_join = jaccard_join._join_tiles
    monkeypatch.setattr(
        jaccard_join,
        "_join_tiles",
        lambda *args: tiled_row_counts.append(args[0].count()) or original_join(*args),
    )
    result_df = link_components(
        create_df(cluster_like, rows), JoinSettings(4, 0.85, region_documents=60)
    )
    assert_same_rows(rows_of(result_df), brute_force_clusters(rows, 4, 85))
    assert tiled_row_counts[0] < 4 * len(rows)


def test_representative_pairs_match_brute_force(spark):
    pairs_df, members_df = similar_pairs(
        create_df(spark, make_adversarial_corpus()), JoinSettings(region_documents=30)
    )
    shingle_sets = {
        doc_id: shingles(text, 5) for doc_id, text in make_adversarial_corpus()
    }
    representatives = {
        shingle_set: doc_id
        for doc_id, shingle_set in sorted(shingle_sets.items(), reverse=True)
        if shingle_set
    }
    assert_same_rows(
        rows_of(members_df),
        [
            (doc_id, representatives.get(shingle_set, doc_id))
            for doc_id, shingle_set in shingle_sets.items()
        ],
    )
    assert_same_rows(
        rows_of(pairs_df),
        brute_force_pairs(
            {doc_id: shingle_set for shingle_set, doc_id in representatives.items()}, 80
        ),
    )


def test_windows_colocate_similar_sets_across_voronoi_boundaries():
    sets = [np.arange(start, start + 100) for start in range(0, 1500, 5)]
    expected = np.abs(np.subtract.outer(np.arange(300), np.arange(300))) <= 2
    membership, _ = voronoi.split(sets, sets[::15], Fraction(4, 5))
    assert (membership @ membership.T)[expected].all()
    assert 300 < membership.sum() < 600 and membership.sum(axis=0).max() < 100
    assert np.array_equal(voronoi.join_region(sets, Fraction(4, 5)), expected)


def test_handles_edge_case_rows(spark):
    words = random_text(4, 23).split()
    long_text = random_text(5, 100_000)
    texts = [
        None,
        None,
        "",
        " \t",
        "One two",
        "one\x0bTWO ",
        "two one",
        "É",
        "é",
        "a\xa0b",
        "a b",
        long_text,
    ]
    texts += [
        apply_random_edits(long_text, 1, 50),
        " ".join(words),
        " ".join(words[:20]),
        " ".join(words[4:]),
    ]
    rows = [*enumerate(texts), (13, texts[13])]
    input_df = with_conflicting_columns(create_df(spark, [*rows, (None, "one two")]))
    expected = brute_force_clusters(rows, 4, 85)
    assert_same_rows(
        rows_of(link_components(input_df, JoinSettings(4, 0.85))), expected
    )
    deduplicated_df = drop_near_duplicates(input_df, JoinSettings(4, 0.85))
    assert_same_rows(
        rows_of(deduplicated_df.select("doc_id")),
        [(None,), *{(root,) for *_, root in expected}],
    )
    assert_conflicting_columns_preserved(deduplicated_df)
    assert link_components(create_df(spark, [])).count() == 0


def test_texts_with_duplicate_id_are_clustered_independently(cluster_like):
    first, second, third = (random_text(seed, 200) for seed in range(3))
    rows = [
        (1, first),
        (5, apply_random_edits(first, 1, 1)),
        (5, second),
        (9, second),
        (7, third),
        (7, apply_random_edits(third, 1, 1)),
    ]
    input_df = create_df(cluster_like, rows)
    components_df = link_components(input_df).select("doc_id", "component_id")
    assert sorted(rows_of(components_df)) == [
        (1, 1),
        (5, 1),
        (5, 5),
        (7, 7),
        (7, 7),
        (9, 5),
    ]
    *leading_rows, last_row = sorted(rows_of(drop_near_duplicates(input_df)))
    assert leading_rows == [(1, first), (5, second)] and last_row in rows[-2:]


def test_tile_size_is_bounded_when_many_texts_share_an_id(spark, monkeypatch):
    tile_sizes = []
    original_join = jaccard_join._join_tiles

    def spy_join_tiles(tiles_df, *args):
        tile_sizes.extend(
            size
            for *_, size in tiles_df.groupBy("region", "low", "high").count().collect()
        )
        return original_join(tiles_df, *args)

    monkeypatch.setattr(jaccard_join, "_join_tiles", spy_join_tiles)
    rows = make_near_duplicates(300)
    deduplicated_df = drop_near_duplicates(
        create_df(spark, [(0, text) for _, text in rows]),
        JoinSettings(region_documents=40),
    )
    assert max(tile_sizes) < 80
    assert deduplicated_df.count() == len(
        {root for *_, root in brute_force_clusters(rows, 5, 80)}
    )


def test_heavily_duplicated_row_is_spread_across_partitions_and_deduplicated(
    cluster_like, monkeypatch
):
    partition_sizes = []
    original_whole_sets = jaccard_join._whole_sets

    def spy_whole_sets(texts_df, *args):
        partition_sizes.extend(
            size
            for _, size in texts_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_whole_sets(texts_df, *args)

    monkeypatch.setattr(jaccard_join, "_whole_sets", spy_whole_sets)
    text = random_text(1, 200)
    other_text = random_text(2, 200)
    duplicates_df = cluster_like.range(3000, numPartitions=12).select(
        F.lit(5).cast("long"), F.lit(text)
    )
    input_df = create_df(
        cluster_like, [(7, apply_random_edits(text, 1, 1)), (9, other_text)]
    ).union(duplicates_df)
    assert sorted(rows_of(drop_near_duplicates(input_df))) == [
        (5, text),
        (9, other_text),
    ]
    assert sum(partition_sizes) == 3001 and max(partition_sizes) < 1600


def test_long_shuffled_chain_forms_single_component(spark):
    ids = random.Random(1).sample(range(1000), 200)
    roots_df = find_component_roots(
        spark.createDataFrame(
            [*zip(ids, ids[1:]), (5000, 5001)], "left long, right long"
        )
    )
    assert dict(roots_df.collect()) == {
        **dict.fromkeys(sorted(ids)[1:], min(ids)),
        5001: 5000,
    }


def test_query_matches_brute_force_and_sql(spark, small_folder):
    expected = brute_force_clusters(
        stored(small_folder, "documents", "doc_id", "text"), 4, 85
    )
    result_df = queries.link_similar_documents(spark, small_folder)
    assert_same_rows(rows_of(result_df), expected)
    assert_matches_sql(result_df, sql.SIMILAR_DOCUMENTS_SQL, small_folder)
