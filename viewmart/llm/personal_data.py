"""Detect personal data (PII) by format, then discover more by bootstrapping from context patterns.

Identifiers in a known format are the seeds. The one to three words before or after each form lexical patterns, such
as "call me on _". Corpus-wide pattern counts distinguish patterns that predict identifiers from those that are just
frequent. The pattern-identifier graph is then scored iteratively, and high-confidence patterns discover identifiers
that match no known format, such as local phone numbers, spelled-out addresses and customer numbers.

The texts are scanned twice and never shuffled. Patterns and identifiers stay in DataFrames regardless of their count.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmart.functions.expressions import array_literal, literal, named_columns
from viewmart.llm.corpus import pack_into_struct
from viewmart.llm.identifiers import PII_FORMATS, find_mentions
from viewmart.llm.pattern_graph import BootstrapSettings, score_graph
from viewmart.llm.phrases import count_phrases
from viewmart.llm.spans import redact_spans_sql
from viewmart.llm.workers import with_text_results
from viewmart.operators.skew import lookup_join
from viewmart.sources.scratch import materialize

KINDS = tuple(pii_format.kind for pii_format in PII_FORMATS)

_SPAN_FIELDS = {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
_MENTION_TYPE = pa.struct(
    {
        **_SPAN_FIELDS,
        "value": pa.string(),
        "before": pa.list_(pa.string()),
        "after": pa.list_(pa.string()),
    }
)
_INSTANCE_KEY = "xxhash64(lower(value))"


@dataclass(frozen=True)
class PersonalDataResult:
    """The ``documents`` annotated with ``personal_data``, and the learned high-confidence ``patterns`` for review."""

    documents: DataFrame
    patterns: DataFrame


def find_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
    *,
    with_names: bool = False,
    keep_text: bool = True,
) -> PersonalDataResult:
    """Add or replace ``personal_data``: the kind, start, end, confidence and ``by_format`` of each span in the text.

    Offsets are in code points, end-exclusive. Spans are sorted by kind in ``KINDS`` order, then by start. Format
    matches have confidence 1 and may overlap if their kinds differ. Every occurrence of a discovered identifier is
    reported. ``seeds`` supplies extra known identifiers as (kind, value) rows and may introduce new kinds.
    ``with_names`` also treats runs of capitalised words as candidates, so a few seed names can bootstrap others.

    Every row is preserved and gets the spans of its own full text, regardless of its id. Null or empty text has no
    spans, and empty input returns empty output. Other columns are passed through.
    """
    scanned = _scan(documents, with_names, keep_text)
    mentions = scanned.selectExpr("row_key", "inline(mentions)").selectExpr(
        "*", f"{_INSTANCE_KEY} AS instance"
    )
    seed_instances = mentions.select("instance", "kind")
    if seeds is not None:
        seed_instances = seed_instances.union(
            seeds.filter("value IS NOT NULL").selectExpr(_INSTANCE_KEY, "kind")
        )
    seed_instances = materialize(
        seed_instances.filter("kind IS NOT NULL")
        .groupBy("instance")
        .agg(*named_columns(kind="min(kind)"))
    )

    patterns, discovered = score_graph(
        _build_edges(documents, mentions, settings), seed_instances, settings
    )
    identifiers = materialize(
        discovered.unionByName(seed_instances.selectExpr("*", "1D AS confidence"))
    )
    extra_spans = lookup_join(
        mentions.filter("kind IS NULL").drop("kind"),
        identifiers,
        "instance",
        spread_by="row_key",
    )
    extra_spans = extra_spans.groupBy("row_key").agg(
        *named_columns(
            added=f"collect_list({_build_span_sql('', 'confidence', False)})"
        )
    )

    format_matches_sql = f"transform(filter(mentions, found -> found.kind IS NOT NULL), found -> {_build_span_sql('found.', '1D', True)})"
    annotated = lookup_join(
        scanned, materialize(extra_spans), "row_key", "left", spread_by="row_key"
    )
    annotated = annotated.selectExpr(
        "row.*",
        f"sort_array(concat({format_matches_sql}, coalesce(added, array()))).span AS personal_data",
    )
    return PersonalDataResult(
        annotated if keep_text else annotated.drop("text"), patterns
    )


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """Redact ``personal_data`` spans in ``text`` with their kind, e.g. [EMAIL]. Overlaps merge and use the first kind."""
    sorted_spans = "sort_array(transform(personal_data, found -> struct(found.start, found.end, found.kind)))"
    return documents.withColumn(
        "text",
        F.expr(
            redact_spans_sql("text", sorted_spans, "concat('[', upper(span.kind), ']')")
        ),
    )


def _scan(documents: DataFrame, with_names: bool, keep_text: bool) -> DataFrame:
    """Return each document as a ``row`` struct with its ``mentions``, materialized to keep its ``row_key`` stable."""

    def extract_mentions(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [find_mentions(text.as_py() or "", with_names) for text in texts],
                pa.list_(_MENTION_TYPE),
            )
        ]

    packed = pack_into_struct(documents.drop("personal_data"), text="text")
    if not keep_text:
        packed = packed.withColumn("row", F.col("row").withField("text", F.lit("")))
    scanned = with_text_results(
        packed,
        extract_mentions,
        pa.schema({"mentions": pa.list_(_MENTION_TYPE)}),
        keep_text=False,
    )
    return materialize(
        scanned.selectExpr("*", "monotonically_increasing_id() AS row_key")
    )


def _build_edges(
    documents: DataFrame, mentions: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Build pattern-instance edges, pruning patterns that would miss the thresholds even if all instances shared a kind."""
    prefix_patterns = "transform(before, (word, at) -> concat_ws(' ', slice(before, at + 1, size(before)), '_'))"
    suffix_patterns = (
        "transform(after, (word, at) -> concat_ws(' ', '_', slice(after, 1, at + 1)))"
    )
    contexts = mentions.selectExpr(
        "instance", f"explode(concat({prefix_patterns}, {suffix_patterns})) AS pattern"
    )
    edges = materialize(
        contexts.groupBy(*named_columns(pattern="lower(pattern)"), "instance").agg(
            *named_columns(mentions="count(*)")
        )
    )

    pattern_support = edges.groupBy("pattern").agg(
        *named_columns(instances="count(*)", filled="sum(mentions)")
    )
    pattern_support = pattern_support.filter(f"instances >= {settings.min_instances}")
    pattern_support = materialize(
        pattern_support.selectExpr("*", "btrim(pattern, '_ ') AS phrase")
    )
    pattern_counts = pattern_support.join(
        count_phrases(documents, pattern_support), "phrase"
    )
    candidates = pattern_counts.filter(
        f"filled >= {literal(settings.min_confidence)} * occurrences"
    )
    candidates = candidates.selectExpr(
        "pattern", "greatest(occurrences, filled) AS occurrences"
    )
    return lookup_join(edges, materialize(candidates), "pattern", spread_by="instance")


def _build_span_sql(field_prefix: str, confidence: str, by_format: bool) -> str:
    """Build SQL for a struct holding the kind's sort key followed by the span."""
    sort_key = f"coalesce(nullif(array_position({array_literal(KINDS)}, {field_prefix}kind), 0), {len(KINDS) + 1})"
    fields = ", ".join(
        f"{field_prefix}{name} AS {name}" for name in ("kind", "start", "end")
    )
    return f"struct({sort_key} AS place, struct({fields}, {confidence} AS confidence, {by_format} AS by_format) AS span)"
