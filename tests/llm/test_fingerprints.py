import pytest

from tests.llm import brute_force
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    documents,
    apply_random_edits,
    create_df,
    random_text,
    stored,
    with_conflicting_columns,
)
from viewmart.llm import queries
from viewmart.llm.fingerprints import (
    containment,
    estimate_containment,
    fingerprint,
    merge_sketches,
    estimate_jaccard,
    with_sketch,
)


def shingles(text: str) -> set[tuple]:
    words = text.lower().split()
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def test_sketch_keeps_all_hashes_below_threshold(spark):
    text = random_text(1, 4000, vocabulary=6)
    row = with_sketch(
        with_sketch(documents(spark, [text]), name="whole", fraction=1)
    ).first()
    assert len(row.whole) == len(shingles(text))
    assert row.sketch == [h for h in row.whole if h < 2**60]


def test_containment_detects_passage_in_long_document(spark):
    passage = random_text(1, 2000)
    long_text = f"{random_text(2, 100_000)}\n{' '.join(passage.split()[:1200]).upper()}\n{random_text(3, 100_000)}"
    pair_df = with_sketch(
        with_sketch(
            spark.createDataFrame([(passage, long_text)], "a string, b string"),
            "a",
            "a",
        ),
        "b",
        "b",
    )
    a_in_b, b_in_a, jaccard = pair_df.selectExpr(
        containment("a", "b"), containment("b", "a"), estimate_jaccard("a", "b")
    ).first()
    assert a_in_b == pytest.approx(
        len(shingles(passage) & shingles(long_text)) / len(shingles(passage)), abs=0.08
    )
    assert b_in_a == pytest.approx(0.006, abs=0.002) and jaccard == pytest.approx(
        0.006, abs=0.002
    )


def test_merged_sketch_is_union_of_inputs(cluster_like):
    first, second, unrelated = (random_text(seed, 1500) for seed in range(3))
    sketches_df = with_sketch(documents(cluster_like, [first, second, second]))
    merged_df = merge_sketches(sketches_df)
    expected = {h for row in sketches_df.collect() for h in row.sketch}
    assert sorted(row.hash for row in merged_df.collect()) == sorted(expected)
    query_df = with_sketch(
        documents(cluster_like, [first, unrelated, f"{second} {unrelated}", None])
    )
    scores = [
        row.containment
        for row in estimate_containment(query_df, merged_df).orderBy("doc_id").collect()
    ]
    assert scores == [1, 0, pytest.approx(0.5, abs=0.08), None]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "Two  words"),
        (4, "two\twords"),
        (4, "two\twords"),
    ]
    sketches_df = with_sketch(
        with_conflicting_columns(create_df(spark, rows)).selectExpr("*", "1 AS sketch"),
        fraction=1,
    )
    columns = [
        fingerprint("sketch"),
        containment("sketch", "sketch"),
        containment("sketch", "array(1L)"),
    ]
    fingerprints, self_containment, disjoint_containment = zip(
        *sketches_df.selectExpr(*columns).collect()
    )
    assert (
        fingerprints[:3] == ("", "", "")
        and len(set(fingerprints[3:])) == 1
        and len(fingerprints[3]) == 16
    )
    assert set(self_containment) == {1} and set(disjoint_containment) == {0}
    assert_conflicting_columns_preserved(sketches_df)
    assert with_sketch(create_df(spark, [])).count() == 0


def test_short_texts_match_only_duplicates_and_containment_matches_brute_force(spark):
    texts = [
        "The cat sat down.",
        "THE CAT  sat down.",
        "Rain is due today.",
        "",
        random_text(1, 400),
    ]
    texts.append(apply_random_edits(texts[-1], 1, 20))
    pairs_df = spark.createDataFrame(
        [(left, right) for left in texts for right in texts],
        "text string, other string",
    )
    sketches_df = with_sketch(with_sketch(pairs_df), "other", "other_sketch")
    metrics = containment("sketch", "other_sketch"), estimate_jaccard(
        "sketch", "other_sketch"
    )
    for left, right, containment_score, jaccard in sketches_df.selectExpr(
        "text", "other", *metrics
    ).collect():
        assert containment_score == brute_force.containment(left, right)
        assert (jaccard == 1) == (left.lower().split() == right.lower().split())
    assert (
        max(brute_force.compute_sketch(texts[0]) + brute_force.compute_sketch(texts[2]))
        < 0
    )
    assert merge_sketches(with_sketch(documents(spark, texts[:4]))).count() == 0


def test_query_matches_brute_force(spark, tiny_folder):
    rows = stored(tiny_folder, "documents", "doc_id", "text")
    expected = {doc_id: brute_force.fingerprint(text) for doc_id, text in rows}
    assert dict(queries.fingerprint_documents(spark, tiny_folder).collect()) == expected
