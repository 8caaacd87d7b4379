"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import sha256
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    documents,
    create_df,
    random_text,
    stored,
    with_conflicting_columns,
)
from viewmart.llm import phrases, queries
from viewmart.llm.identifiers import find_mentions
from viewmart.llm.pattern_graph import BootstrapSettings
from viewmart.llm.personal_data import KINDS, find_personal_data, redact_personal_data

FRAGMENTS = [
    "a",
    "1",
    "25",
    "256",
    "007",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    ")",
    "_",
    "\n",
    "é",
    "٣",
    "b@c.d",
    "1.2.3.4",
]
FRAGMENTS += ["4111 1111 1111 1111", "+1 555 010 9999"]


def passes_luhn(digits: str) -> bool:
    products = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(int(digit) for product in products for digit in str(product)) % 10 == 0


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


def discovered_identifiers(result) -> set[tuple[str, str]]:
    spans = (
        (row.text, span)
        for row in result.documents.collect()
        for span in row.personal_data
    )
    return {
        (span.kind, text[span.start : span.end])
        for text, span in spans
        if not span.by_format
    }


def add_filler_text(sentences: list[str]) -> list[str]:
    return [
        f"the {random_text(seed, 12)} {text} {random_text(seed + 999, 9)}"
        for seed, text in enumerate(sentences)
    ]


@settings(deadline=None, max_examples=2000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_format_detection_matches_reference_regexes(text):
    assert sorted(
        mention[:3] for mention in find_mentions(text) if mention.kind
    ) == sorted(reference_spans(text))


@pytest.mark.parametrize(
    "piece", ["a", "1", "1.", "1 ", "+1", "a@", "a.", "@a", "(1", "1-a ", "[at]", "0:"]
)
def test_scan_avoids_catastrophic_backtracking(piece):
    assert "x@y.org" in [
        mention.value for mention in find_mentions(f"{piece * 50_000}b: x@y.org")
    ]


def test_phrase_counts_are_exact_with_saturated_bitmap_filter(
    cluster_like, monkeypatch
):
    monkeypatch.setattr(phrases, "_MAX_FILTER_BYTES", 1)
    texts = ["Call me, CALL ME on call", "me on é", None, "", "É-call"]
    expected = {"call": 4, "call me": 2, "call me on": 1, "on É": 1, "absent": 0}
    phrases_df = cluster_like.createDataFrame(
        [(phrase,) for phrase in [*expected, "call"]], "phrase string"
    )
    assert (
        dict(
            phrases.count_phrases(
                documents(cluster_like, texts).coalesce(1), phrases_df
            ).collect()
        )
        == expected
    )


def test_bootstrapping_learns_new_patterns_from_discovered_identifiers(cluster_like):
    local_numbers = [f"(020) 7946 09{number}" for number in range(10, 17)]
    sentences = [f"Call me on +44 20 7946 01{number}." for number in range(10, 50)]
    sentences += [
        f"{prefix} {number},"
        for prefix in ("call me on", "Our fax:")
        for number in local_numbers
    ]
    sentences += [f"Write to user{number}@example.org" for number in range(9)]
    sentences += [
        "our fax 555-0199",
        "write to kim [at] example [dot] org",
        f"Just {local_numbers[0]}",
        "the year 1999-2004",
    ]
    sentences += [f"the +1 555 010 99{number}" for number in range(10, 16)]
    docs_df = documents(cluster_like, add_filler_text(sentences))
    expected_first_round = {
        *(("phone", number) for number in local_numbers),
        ("email", "kim [at] example [dot] org"),
    }
    assert (
        discovered_identifiers(
            find_personal_data(docs_df, settings=BootstrapSettings(max_rounds=1))
        )
        == expected_first_round
    )

    result = find_personal_data(docs_df)
    assert discovered_identifiers(result) == expected_first_round | {
        ("phone", "555-0199")
    }
    patterns = {row.pattern: row.confidence for row in result.patterns.collect()}
    assert (
        patterns["call me on _"] > 0.9
        and "our fax _" in patterns
        and "the _" not in patterns
    )
    redacted_texts = [
        row.text for row in redact_personal_data(result.documents).collect()
    ]
    assert sum("Just [PHONE] " in text for text in redacted_texts) == 1 and not any(
        "7946" in text for text in redacted_texts
    )


def test_learns_patterns_from_custom_seeds_but_not_duplicate_mentions(spark):
    sentences = ["Server at 10.0.0.1"] * 40 + ["Server at rack-17b"]
    sentences += [f"Customer no. KD-{number}" for number in range(7000, 7007)]
    seeds_df = spark.range(7000, 7005).selectExpr(
        "'customer' AS kind", "concat('kd-', id) AS value"
    )
    result = find_personal_data(documents(spark, add_filler_text(sentences)), seeds_df)
    assert discovered_identifiers(result) == {
        ("customer", f"KD-{number}") for number in range(7000, 7007)
    }


def test_name_detection_is_opt_in():
    text = "Dear Ada Byron, meet João da Silva and Mary-Jo K. O'Neil or Ian McDonald. Hello there. NASA Rocks."
    names = [
        "Dear Ada Byron",
        "Ada Byron",
        "João da Silva",
        "Mary-Jo K. O'Neil",
        "Ian McDonald",
    ]
    assert [mention.value for mention in find_mentions(text, with_names=True)] == names
    assert find_mentions(text) == find_mentions("Ab-" * 50_000, with_names=True) == []


def test_seed_names_discover_person_names_but_not_place_names(spark):
    seed_names = [
        f"{first} {last}"
        for first in ("Ana", "Bo", "Émile")
        for last in ("Quill", "van der Zee")
    ]
    unseen_names = ["Ida M. Okoro", "Rui dos Reis"]
    sentences = [f"signed by {name}," for name in seed_names + unseen_names] + [
        "we met Ida M. Okoro",
        "off to New Harbour",
    ]
    seeds_df = spark.createDataFrame(
        [("name", name) for name in seed_names], "kind string, value string"
    )
    result = find_personal_data(
        documents(spark, add_filler_text(sentences)), seeds_df, with_names=True
    )
    assert discovered_identifiers(result) == {
        ("name", name) for name in seed_names + unseen_names
    }
    assert not any(
        "Okoro" in row.text for row in redact_personal_data(result.documents).collect()
    )


def test_handles_edge_case_rows(spark):
    pii_text = "😀 +4222222222222 or a@b.co"
    rows = [
        (1, None),
        (2, ""),
        (None, pii_text),
        (None, pii_text),
        (2, f"{random_text(1, 100_000)} 10.0.0.255"),
    ]
    input_df = with_conflicting_columns(create_df(spark, rows)).selectExpr(
        "*", "1 AS personal_data", "2 AS mentions", "3 AS row_key"
    )
    result_df = find_personal_data(input_df).documents
    results = result_df.collect()
    assert Counter((row.doc_id, row.text) for row in results) == Counter(rows)
    for row in results:
        assert [span[:3] for span in row.personal_data] == reference_spans(
            row.text or ""
        )
        assert (row.mentions, row.row_key) == (2, 3)
    redacted_df = redact_personal_data(result_df)
    expected = {None, "", "😀 [PHONE] or [EMAIL]", f"{random_text(1, 100_000)} [IP]"}
    assert {row.text for row in redacted_df.collect()} == expected
    assert_conflicting_columns_preserved(redacted_df)
    assert find_personal_data(create_df(spark, [])).documents.count() == 0


def test_query_matches_reference_without_false_positives_from_random_contexts(
    spark, small_folder
):
    results = {
        row.doc_id: tuple(row)[1:]
        for row in queries.find_personal_data(spark, small_folder).collect()
    }
    for doc_id, text in stored(small_folder, "documents", "doc_id", "text"):
        spans = reference_spans(text)
        counts, serialized_spans = Counter(kind for kind, *_ in spans), ",".join(
            ":".join(map(str, span)) for span in spans
        )
        assert results[doc_id] == (
            *(counts[kind] for kind in KINDS),
            sha256(serialized_spans),
            serialized_spans,
        )
    assert all(any(row[i] for row in results.values()) for i in range(len(KINDS)))
