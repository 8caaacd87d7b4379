"""Scaled MinHash sketches of texts (Irber et al., "FracMinHash", 2022).

A sketch contains every shingle hash in the lowest ``fraction`` of the hash range. All texts sample the same
shingles, so sketch size grows with text length, the union of sketches is the sketch of the union, and a paragraph's
containment in a book or a whole corpus can be estimated. Only sketches built with the same settings are comparable.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmart.functions.expressions import named_columns
from viewmart.llm.corpus import let, split_words
from viewmart.operators.skew import lookup_join
from viewmart.sources.scratch import materialize


def with_sketch(
    df: DataFrame,
    text: str = "text",
    name: str = "sketch",
    *,
    fraction: float = 0.125,
    shingle_words: int = 5,
) -> DataFrame:
    """Add or replace column ``name`` with the sketch of ``text``: its distinct retained hashes in ascending order.

    Text is lowercased and split on whitespace. A text shorter than ``shingle_words`` is treated as one shingle.
    Null or blank text yields an empty sketch. If no hash is retained, the sketch is a single negative digest of all
    the words, so it matches only exact duplicates. Rows are sketched independently; empty input gives empty output.
    """
    if not 0 < fraction <= 1 or shingle_words < 1:
        raise ValueError(
            "the fraction must lie in (0, 1], and a shingle needs at least one word"
        )
    starts = f"sequence(1, greatest(size(words) - {shingle_words - 1}, 1))"
    hashes = f"transform({starts}, start -> shiftrightunsigned(xxhash64(slice(words, start, {shingle_words})), 1))"
    retained = f"sort_array(array_distinct(filter({hashes}, code -> code <= {int(fraction * 2**63) - 1}L)))"
    digest = "array(~shiftrightunsigned(xxhash64(words), 1))"
    sketch = f"if(size(words) = 0, array(), {let('retained', retained, f'if(size(retained) > 0, retained, {digest})')})"
    return df.withColumn(
        name, F.expr(let("words", split_words(f"lower({text})"), sketch))
    )


def fingerprint(sketch: str) -> str:
    """Return a SQL expression that encodes a sketch as a string, with 16 hexadecimal digits per hash."""
    return f"array_join(transform({sketch}, code -> lpad(hex(code), 16, '0')), '')"


def containment(query: str, reference: str) -> str:
    """Return a SQL expression estimating, from two sketches, the fraction of ``query`` shingles in ``reference``.

    An empty ``query`` scores 1 if ``reference`` is also empty, and 0 otherwise.
    """
    return f"coalesce(try_divide({_intersection_size(query, reference)}, size({query})), if(size({reference}) = 0, 1D, 0D))"


def estimate_jaccard(left: str, right: str) -> str:
    """Return a SQL expression estimating Jaccard similarity from two sketches. Two empty sketches score 1."""
    return f"coalesce(try_divide({_intersection_size(left, right)}, size(array_union({left}, {right}))), 1D)"


def merge_sketches(sketches_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Union the sketches in each group, returning one row per ``hash`` so that groups can be arbitrarily large."""
    return (
        sketches_df.select(*by, F.explode("sketch").alias("hash"))
        .filter("hash >= 0")
        .distinct()
    )


def estimate_containment(sketches_df: DataFrame, merged_df: DataFrame) -> DataFrame:
    """Return each doc_id's hash count (``hashes``) and the fraction found in the merged sketch (``containment``).

    Containment is null for a text with no retained hashes. Rows with the same doc_id are aggregated together.
    """
    hashes_df = materialize(
        sketches_df.selectExpr(
            "doc_id", "explode_outer(filter(sketch, code -> code >= 0)) AS hash"
        )
    )
    reference_df = materialize(
        merged_df.selectExpr("hash", "true AS is_known").distinct()
    )
    grouped = lookup_join(
        hashes_df, reference_df, "hash", "left", spread_by="doc_id"
    ).groupBy("doc_id")
    return grouped.agg(
        *named_columns(
            hashes="count(hash)", containment="try_divide(count(is_known), count(hash))"
        )
    )


def _intersection_size(left: str, right: str) -> str:
    return f"size(array_intersect({left}, {right}))"
