"""Detect and redact credentials, using a trigram index to prefilter the documents for each rule.

For each trigram and block of 64 consecutive ids, the index stores a bitmap of the documents containing the trigram.
A rule's Boolean trigram query is evaluated as bitwise operations on those postings, and its regular expression runs
only on the candidate documents. A rule without required trigrams falls back to a full scan.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmart.functions.expressions import literal, named_columns
from viewmart.llm.corpus import pack_into_struct, let
from viewmart.llm.spans import redact_spans_sql, running
from viewmart.llm.trigram_query import TrigramQuery, build_trigram_query
from viewmart.operators.skew import lookup_join
from viewmart.sources.scratch import materialize


@dataclass(frozen=True)
class Rule:
    """A detection rule: reports leftmost, non-overlapping matches whose ``group`` has at least ``min_length`` characters.

    The pattern is a Java regular expression that must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# The published formats of some widely used credentials.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=:,\\\s]++|-(?!----))*+-----END [A-Z ]{0,20}KEY-----",
    ),
    Rule("github_token", r"(?<!\w)gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"(?<!\w)xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe_key", r"(?<!\w)[sr]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
)

RULES = (*BASE_RULES, *FORMAT_RULES)

_BLOCK_ID_SQL = "shiftright(coalesce(CAST(doc_id AS BIGINT), 0), 6)"
_DOC_BIT_SQL = "shiftleft(1L, CAST(coalesce(CAST(doc_id AS BIGINT), 0) & 63 AS INT))"
_EMPTY_SPANS_SQL = (
    "CAST(array() AS ARRAY<STRUCT<start: INT, rule: INT, end: INT, kind: STRING>>)"
)


def build_trigram_index(documents: DataFrame) -> DataFrame:
    """Build a byte-trigram inverted index of the lowercased texts: trigram, block, and the ``holders`` bitmap.

    Persist it to reuse across rule sets. If left lazy, Spark computes only the postings that a scan needs.
    """
    texts = documents.select(
        *named_columns(
            block=_BLOCK_ID_SQL, bit=_DOC_BIT_SQL, folded="CAST(lower(text) AS BINARY)"
        )
    )
    starts = texts.selectExpr(
        "*", "explode(sequence(1, greatest(length(folded) - 2, 1))) AS start"
    )
    trigrams = starts.selectExpr(
        "substring(folded, start, 3) AS trigram", "block", "bit"
    )
    return (
        trigrams.filter("length(trigram) = 3")
        .groupBy("trigram", "block")
        .agg(*named_columns(holders="bit_or(bit)"))
    )


def build_candidate_bitmaps(
    index: DataFrame, queries: Sequence[TrigramQuery]
) -> DataFrame:
    """Return each block that has a match, with a ``candidates`` array of one document bitmap per query."""

    def to_binary_literal(trigram: str) -> str:
        return f"X'{trigram.encode().hex()}'"

    def build_postings_sql(trigram: str) -> str:
        return f"bit_or(if(trigram = {to_binary_literal(trigram)}, holders, 0L))"

    query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    blocks = index.filter(
        f"trigram IN ({', '.join(map(to_binary_literal, query_trigrams))})"
    ).groupBy("block")
    bitmaps = blocks.agg(
        *named_columns(
            candidates=f"array({', '.join(query.render(build_postings_sql) for query in queries)})"
        )
    )
    return bitmaps.filter("exists(candidates, bitmap -> bitmap != 0)")


def scan_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add or replace ``secrets``: a sorted array of the start, rule index, end and kind of each finding in the full text.

    A finding spans its entire match, in zero-based, end-exclusive code points. Findings from different rules may
    overlap. Null text has no findings. Rows with a duplicate or null doc_id share candidate bits, but each gets the
    findings of its own text. Empty input returns empty output. ``index`` is an optional persisted result of
    ``build_trigram_index`` for the same documents.
    """
    queries = {
        rule: query for rule in rules if (query := build_trigram_query(rule.pattern))
    }
    packed = pack_into_struct(
        documents.drop("secrets"), block=_BLOCK_ID_SQL, bit=_DOC_BIT_SQL
    )
    if queries:
        bitmaps = build_candidate_bitmaps(
            build_trigram_index(documents) if index is None else index,
            list(queries.values()),
        )
        packed = lookup_join(
            packed, materialize(bitmaps), "block", "left", spread_by="row.text"
        )
    prefilters = {
        rule: f"(candidates[{query_index}] & bit) != 0"
        for query_index, rule in enumerate(queries)
    }
    span_exprs = (
        f"if({prefilters.get(rule, 'true')} AND row.text IS NOT NULL, {_spans('row.text', rule, rule_index)}, {_EMPTY_SPANS_SQL})"
        for rule_index, rule in enumerate(rules)
    )
    return packed.selectExpr(
        "row.*",
        f"sort_array(concat({', '.join([_EMPTY_SPANS_SQL, *span_exprs])})) AS secrets",
    )


def redact_secrets(documents: DataFrame, placeholder: str = "[REDACTED]") -> DataFrame:
    """Replace ``secrets`` spans in ``text`` with the placeholder, merging overlaps. Text without secrets is unchanged."""
    return documents.withColumn(
        "text", F.expr(redact_spans_sql("text", "secrets", literal(placeholder)))
    )


def _spans(text: str, rule: Rule, rule_index: int) -> str:
    """Build SQL for a rule's findings. Spark does not return match offsets, so they are summed from match and gap lengths."""
    pattern = literal(rule.pattern)
    gaps = f"slice(split({text}, {pattern}), 1, size(hits))"
    end_offsets = running(
        "try_add", f"zip_with({gaps}, hits, (gap, hit) -> length(gap) + length(hit))"
    )
    span = f"struct(stop - length(hits[nth]) AS start, {rule_index} AS rule, stop AS end, {literal(rule.kind)} AS kind)"
    spans = f"transform({end_offsets}, (stop, nth) -> {span})"
    min_length_filter = (
        f"filter({spans}, (span, nth) -> length(measured[nth]) >= {rule.min_length})"
    )
    valid_spans = let(
        "measured",
        f"regexp_extract_all({text}, {pattern}, {rule.group})",
        min_length_filter,
    )
    return let(
        "hits",
        f"regexp_extract_all({text}, {pattern}, 0)",
        f"if(size(hits) > 0, {valid_spans}, {_EMPTY_SPANS_SQL})",
    )
