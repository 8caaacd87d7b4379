"""Tests for secret scanning and redaction. All credentials are synthetic."""

import hashlib
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import assert_matches_sql, assert_same_rows, rows_of
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    documents,
    create_df,
    stored,
    with_conflicting_columns,
)
from viewmart.llm import queries, secrets, sql
from viewmart.llm.trigram_query import TrigramQuery, build_trigram_query

HEX = "0123456789abcdef" * 2
REFERENCE_RULES = [
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
    *((rule.kind, rule.pattern, 0, 1) for rule in secrets.FORMAT_RULES),
]
FRAGMENTS = [
    *(
        "token",
        "SeCrEt",
        "api_key",
        "APIKEY",
        "passwd",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "İé",
    ),
    *(
        "abc",
        "abcdefgh",
        "AKIA",
        "ABCDEF",
        HEX[:20],
        HEX,
        "gh" + "p_" + "x" * 36,
        "xo" + "xb-0000000000",
    ),
]


def brute_force_secrets(text: str | None) -> list[tuple]:
    return sorted(
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    )


def matches_query(query: TrigramQuery | str, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(term, text) for term in query.terms
    )


def patterns(inner):
    quantified = st.tuples(inner, st.sampled_from(["?", "*", "+", "{2}", "{1,3}"])).map(
        lambda x: f"(?:{x[0]}){x[1]}"
    )
    subpatterns = st.lists(inner, min_size=2, max_size=3)
    return (
        quantified
        | subpatterns.map("".join)
        | subpatterns.map(lambda alternatives: f"({'|'.join(alternatives)})")
    )


@given(
    st.data(),
    st.recursive(
        st.sampled_from(["a", "bC", "abcd", "[ab]", "[^a]", ".", "é", "(?i:xyz)"]),
        patterns,
    ),
)
def test_trigram_query_has_no_false_negatives(data, pattern):
    assert matches_query(
        build_trigram_query(pattern), data.draw(st.from_regex(pattern, fullmatch=True))
    )


def test_trigram_query_requires_trigrams_of_at_least_one_alternative():
    query = build_trigram_query("(?i)(token|api_?key)=.+")
    assert (
        matches_query(query, "APIKEY=")
        and matches_query(query, "token=")
        and not matches_query(query, "toke api key=")
    )


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{32,}", "abc|d", "(abc)*", r"\p{L}abc", "[a-c&&[b]]cd", "[a[b]]cd"],
)
def test_patterns_without_known_required_trigrams_fall_back_to_full_scan(pattern):
    assert not build_trigram_query(pattern)


def test_scan_matches_brute_force_on_edge_case_rows(cluster_like):
    rng = random.Random(1)
    rows = [
        (i - 100, "".join(rng.choices(FRAGMENTS, k=rng.randrange(30))))
        for i in range(600)
    ]
    rows += [
        (None, f"token={HEX}"),
        (7, None),
        (7, "token=secret: abcdefghij"),
        rows[0],
        (2**62, f"é{HEX} " * 20_000),
    ]
    scanned_df = secrets.scan_secrets(
        with_conflicting_columns(create_df(cluster_like, rows)).selectExpr(
            "*", "0 AS secrets"
        )
    )
    results = scanned_df.select("text", "secrets").collect()
    assert len(results) == len(rows)
    for text, spans in results:
        assert list(map(tuple, spans)) == brute_force_secrets(text)
    assert_conflicting_columns_preserved(scanned_df)
    assert secrets.scan_secrets(create_df(cluster_like, [])).count() == 0


def test_persisted_index_selects_candidate_documents(spark, tmp_path):
    docs_df = documents(
        spark, ["a TOKEN=abcdefgh", "plain", "toke ken", f"token=abcdefgh {HEX}"]
    )
    secrets.build_trigram_index(docs_df.filter("doc_id < 3")).write.parquet(
        str(tmp_path / "index")
    )
    index_df = spark.read.parquet(str(tmp_path / "index"))
    assert rows_of(
        secrets.build_candidate_bitmaps(
            index_df, [build_trigram_query("token"), build_trigram_query("lai")]
        )
    ) == [(0, [5, 2])]
    result_df = (
        secrets.scan_secrets(docs_df, index=index_df)
        .orderBy("doc_id")
        .select("secrets.kind")
    )
    assert rows_of(result_df) == [(["assign"],), ([],), ([],), (["hex"],)]


def test_redaction_merges_overlapping_spans(spark):
    private_key = (
        "-----BEGIN RSA PRIVATE"
        + " KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    )
    texts = [f'😀 token = "{HEX}.{HEX}" é {HEX}', f"{private_key}!", "nothing", None]
    redacted_df = secrets.redact_secrets(
        secrets.scan_secrets(documents(spark, texts)), "#"
    ).orderBy("doc_id")
    assert [row.text for row in redacted_df.collect()] == [
        '😀 #" é #',
        "#!",
        "nothing",
        None,
    ]


def test_query_reports_every_document(spark, small_folder):
    def serialize_spans(spans: list[tuple]) -> str:
        return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)

    result = queries.scan_secrets(spark, small_folder).toArrow()
    assert_matches_sql(
        result.drop_columns(["base_sha256", "spans"]),
        sql.SECRET_COUNTS_SQL,
        small_folder,
    )
    spans_by_doc = {
        doc_id: brute_force_secrets(text)
        for doc_id, text in stored(small_folder, "documents", "doc_id", "text")
    }
    expected = [
        (
            doc_id,
            hashlib.sha256(
                serialize_spans([span for span in spans if span[1] < 3]).encode()
            ).hexdigest(),
            serialize_spans(spans),
        )
        for doc_id, spans in spans_by_doc.items()
    ]
    assert any(spans_by_doc.values())
    assert_same_rows(
        rows_of(result.select(["doc_id", "base_sha256", "spans"])), expected
    )


@pytest.mark.parametrize("line_break", ["\n", r"\n"])
def test_redacts_encrypted_private_key_including_headers(spark, line_break):
    pem_boundary = "-----{} RSA PRIVATE KEY-----".format
    lines = [
        pem_boundary("BEGIN"),
        "Proc-Type: 4,ENCRYPTED",
        "DEK-Info: AES-128-CBC,00FF",
        "",
        "bWFkZSB1cA==",
        pem_boundary("END"),
    ]
    scanned_df = secrets.scan_secrets(
        documents(spark, [f"before {line_break.join(lines)} after"])
    )
    assert secrets.redact_secrets(scanned_df).first().text == "before [REDACTED] after"
