import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows, rows_of
from tests.llm.brute_force import (
    collapsed,
    run_summary,
    find_periodic_runs,
    split_words,
)
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    documents,
    create_df,
    random_text,
    stored,
    with_conflicting_columns,
)
from viewmart.llm import queries
from viewmart.llm.periodic_runs import find_runs, summarize_runs
from viewmart.llm.square_catchers import Run, RunDetector

NESTED_REPEATS = st.recursive(
    st.lists(st.integers(0, 2), min_size=1, max_size=7),
    lambda children: st.builds(
        lambda prefix, unit, repeats: prefix + unit * repeats + unit[:-2],
        children,
        children,
        st.integers(1, 5),
    ),
    max_leaves=6,
)


def detect_runs(
    words: list[int], batch_size: int, min_repeats: int, min_words: int
) -> list[tuple]:
    detector = RunDetector(len(words), min_repeats, min_words)
    runs = [
        run
        for start in range(0, len(words), batch_size)
        for run in detector.append(words[start : start + batch_size])
    ]
    return [
        (run.start, run.length, run.period)
        for run in sorted([*runs, *detector.open_runs])
    ]


@settings(deadline=None, max_examples=300)
@given(
    NESTED_REPEATS,
    st.sampled_from([1, 7, 64, 10**6]),
    st.integers(2, 5),
    st.integers(0, 12),
)
def test_detector_finds_all_runs_regardless_of_batch_size(
    words, batch_size, min_repeats, min_words
):
    assert detect_runs(words, batch_size, min_repeats, min_words) == find_periodic_runs(
        words, min_repeats, min_words
    )


def test_detector_handles_dense_runs_and_hash_collisions():
    fibonacci, previous = [0, 1], [0]
    while len(fibonacci) < 2500:
        fibonacci, previous = fibonacci + previous, fibonacci
    thue_morse = [i.bit_count() % 2 for i in range(8192)]
    for words in (fibonacci, thue_morse):
        assert detect_runs(words, 1000, 2, 2) == find_periodic_runs(words, 2, 2)


def test_run_opens_when_square_completes_and_extends_with_later_squares():
    detector, states = RunDetector(10), []
    for word in [9, 1, 2, 3, 1, 2, 3, 1, 7]:
        states.append((detector.append(np.array([word])), detector.open_runs))
    assert states == [
        *[([], [])] * 6,
        ([], [Run(1, 3, 7)]),
        ([], [Run(1, 3, 8)]),
        ([Run(1, 3, 8)], []),
    ]


def test_handles_nested_overlapping_and_tied_runs(spark):
    texts = [
        "x " + "a a a a a a a b " * 5 + "y",
        "a b a b a b a b b b b b b c",
        "p q " * 6 + "r " * 6 + "s t u " * 6,
        "a a a a a A a\xa0a",
        "é\t😀\n" * 4,
        *["a b c d"] * 5,
    ]
    expected = [
        (doc_id, *run_summary(split_words(text))) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        rows_of(summarize_runs(documents(spark, texts).coalesce(1))), expected
    )
    assert find_runs(documents(spark, texts[:1])).first().collapsed == "x a b y"


def test_handles_edge_case_rows(spark):
    repeat_unit = random_text(1, 30_011)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "z " * 300_000),
        (4, f"start {' '.join([repeat_unit] * 4)} end"),
    ]
    rows += [(5, "w w w w w w")] * 2
    result_df = find_runs(
        with_conflicting_columns(create_df(spark, rows)).selectExpr(
            "*", "1 AS runs", "2 AS collapsed"
        )
    )
    expected = [
        [],
        [],
        [],
        [(0, 300_000, 1)],
        [(1, 4 * 30_011, 30_011)],
        [(0, 6, 1)],
        [(0, 6, 1)],
    ]
    for row, (_, text), runs in zip(result_df.collect(), rows, expected, strict=True):
        assert (row.text, list(map(tuple, row.runs)), row.collapsed) == (
            text,
            runs,
            collapsed(split_words(text), runs),
        )
    assert_conflicting_columns_preserved(result_df)
    assert summarize_runs(create_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="twice"):
        find_runs(create_df(spark, []), min_repeats=1)


def test_query_matches_brute_force(spark, small_folder):
    rows = stored(small_folder, "documents", "doc_id", "text")
    expected = [(doc_id, *run_summary(split_words(text))) for doc_id, text in rows]
    assert_same_rows(rows_of(queries.find_periodic_runs(spark, small_folder)), expected)
