import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_matches_sql, assert_same_rows, rows_of
from tests.llm import brute_force
from tests.llm.samples import create_df, with_conflicting_columns
from viewmart.llm import queries
from viewmart.llm.hard_negatives import MiningSettings, mine_hard_negatives
from viewmart.llm.sql import HARD_NEGATIVES_SQL
from viewmart.llm.threshold_search import SortedLists, ScoreWindow

LABELLED_VECTOR_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)
VECTORS = st.lists(st.integers(-3, 3), min_size=3, max_size=3)
WINDOWS = st.lists(
    st.builds(ScoreWindow, st.integers(-20, 20), st.integers(-20, 20)), max_size=4
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(VECTORS, st.booleans()), min_size=1, max_size=80),
    VECTORS,
    WINDOWS,
    st.integers(1, 4),
)
def test_threshold_algorithm_matches_full_scan_including_ties(rows, anchor, windows, k):
    vectors, is_eligible = map(np.array, zip(*rows))
    scores = vectors @ anchor
    ranked = [
        (scores[i], i) for i in np.argsort(-scores, kind="stable") if is_eligible[i]
    ]
    expected = [
        [entry for entry in ranked if min_score <= entry[0] <= max_score][:k]
        for min_score, max_score in windows
    ]
    assert (
        SortedLists(vectors).search(np.array(anchor), windows, k, is_eligible).best
        == expected
    )


def test_search_terminates_early():
    vectors = np.floor(256 * np.random.default_rng(0).normal(size=(50_000, 3))).astype(
        np.int64
    )
    anchor = np.array([300, -200, 100])
    max_score = int((vectors @ anchor).max())
    windows = [
        ScoreWindow(max_score // 2, max_score * 95 // 100),
        ScoreWindow(2 * max_score, 3 * max_score),
    ]
    result = SortedLists(vectors).search(anchor, windows, 3, np.ones(50_000, bool))
    assert list(map(len, result.best)) == [3, 0] and result.scored < 5000


def test_matches_brute_force_with_small_tiles_and_skewed_data(cluster_like):
    rng = np.random.default_rng(1)
    vectors = (rng.integers(-6, 7, (900, 5)) / 256 + 0.001).astype(np.float32)
    vectors[::3] = vectors[0]
    labels = np.where(rng.random(900) < 0.5, 0, rng.integers(1, 40, 900))
    rows = list(zip(range(-450, 450), vectors.tolist(), labels.tolist()))
    small_tile_settings = MiningSettings(shard_rows=100, block_anchors=16)
    actual = rows_of(
        mine_hard_negatives(
            create_df(cluster_like, rows, LABELLED_VECTOR_SCHEMA),
            "vec_id % 10 = 0",
            small_tile_settings,
        )
    )
    assert_same_rows(
        actual, brute_force.hard_negatives(rows, lambda vec_id: vec_id % 10 == 0)
    )
    assert len(actual) > 900


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [1, 0], 1),
        (1, [1, 0], 1),
        (2, [0.75, 0], 2),
        (3, [0, 0], 1),
        (4, [0, 0], 3),
        (5, [-1, 0], 1),
    ]
    valid_rows += [
        (6, [0.5, 9], 2),
        (7, [2**22, 0], 4),
        (8, [2**22, 1], 4),
        (9, [3 * 2**20, 0], 5),
    ]
    invalid_rows = [
        (20, None, 1),
        (21, [1, None], 2),
        (22, [float("nan"), 1], 2),
        (23, [1, float("-inf")], 2),
    ]
    invalid_rows += [(24, [0.8, 0], None), (None, [0.8, 0], 2)]
    input_rows = [
        *valid_rows[:2],
        (2, [0.75], 2),
        (3, [], 1),
        *valid_rows[4:],
        *invalid_rows,
        valid_rows[1],
        (6, [0.25, 9], 1),
    ]
    input_df = with_conflicting_columns(
        create_df(spark, input_rows, LABELLED_VECTOR_SCHEMA)
    ).selectExpr("*", "1 AS is_anchor", "2 AS vector", "3 AS pool")
    assert_same_rows(
        rows_of(mine_hard_negatives(input_df)),
        brute_force.hard_negatives(valid_rows, lambda _: True),
    )
    for rows in ([], valid_rows[:1], invalid_rows):
        assert (
            mine_hard_negatives(create_df(spark, rows, LABELLED_VECTOR_SCHEMA)).count()
            == 0
        )


def test_rejects_scores_that_overflow_int64(spark):
    with pytest.raises(ValueError, match="64 bits"):
        mine_hard_negatives(create_df(spark, [(0, [1e30], 1)], LABELLED_VECTOR_SCHEMA))


def test_query_matches_sql(spark, small_folder):
    assert_matches_sql(
        queries.mine_hard_negatives(spark, small_folder),
        HARD_NEGATIVES_SQL,
        small_folder,
    )
