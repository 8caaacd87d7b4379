"""Parse CSV records (RFC 4180) from text lines, supporting files of any size and tolerating malformed records.

Spark's multi-line reader processes each file in one task, and a record truncated inside quotes consumes the records
after it. Here files are read line by line, in splits. Only a line with an odd number of quotes can open or close a
multi-line record. Two successive such lines are merged, with the lines between them, if the result is well-formed.
Every other line is its own record, so a malformed record never corrupts adjacent ones.
"""

from pyspark.sql import DataFrame

from viewmart.functions.expressions import literal, named_columns
from viewmart.operators.ordering import number_rows, with_previous
from viewmart.operators.skew import lookup_join
from viewmart.sources.scratch import materialize, materialize_with_metrics

MAX_RECORD_LINES = 100_000

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"|[^",\n]*+)'
_OPENING = rf'\A(?:{_FIELD},)++"{_INSIDE_QUOTES}\z'
_CLOSING = rf'\A{_INSIDE_QUOTES}"(?:,{_FIELD})*+\r?\z'
_HAS_ODD_QUOTES = """(octet_length(text) - octet_length(replace(text, '"'))) % 2 = 1"""


def is_record_expr(text: str, fields: int) -> str:
    """Return a SQL predicate that checks whether ``text`` is a single record with the given number of fields."""
    return f"{text} RLIKE {literal(rf'\A{_FIELD}(?:,{_FIELD}){{{fields - 1}}}\r?\z')}"


def split_fields_expr(record: str) -> str:
    """Return SQL that splits a well-formed record into fields, preserving their quotes."""
    regex_split = f"regexp_extract_all({record} || ',', {literal(f'({_FIELD}),')})"
    return f"""if(contains({record}, '"'), {regex_split}, split({record}, ','))"""


def unquote_expr(field: str) -> str:
    """Return SQL that unquotes a field. An empty field becomes null if unquoted, or the empty string if quoted."""
    unquoted = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""if(startswith({field}, '"'), {unquoted}, nullif({field}, ''))"""


def merge_multiline_records(lines: DataFrame, fields: int) -> DataFrame:
    """Merge each file's lines, ordered by ``block`` and ``turn``, into one (file, text) row per record.

    Records spanning more than ``MAX_RECORD_LINES`` lines are not merged.
    """
    if lines.select("text").filter(_HAS_ODD_QUOTES).isEmpty():
        return lines.select("file", "text")
    lines = number_rows(lines, ["file", "block", "turn"], "line").select(
        "file", "line", "text"
    )
    # Materialize this small subset: it is read several times, and its actual size determines the join strategy.
    odd_quote_lines = materialize(lines.filter(_HAS_ODD_QUOTES))
    spans = with_previous(
        odd_quote_lines, "file", ["line"], {"first": "line", "opening": "text"}
    ).filter(
        f"opening RLIKE {literal(_OPENING)} AND text RLIKE {literal(_CLOSING)} AND line - first < {MAX_RECORD_LINES}"
    )
    span_lines = materialize(
        spans.selectExpr("first", "explode(sequence(first, line)) AS line")
    )
    fragments = lookup_join(lines, span_lines, "line", spread_by="line")
    aggregations = named_columns(
        last="max(line)",
        text=r"array_join(sort_array(collect_list((line, text))).text, '\n')",
    )
    records = (
        fragments.groupBy("file", "first")
        .agg(*aggregations)
        .filter(is_record_expr("text", fields))
    )
    records, metrics = materialize_with_metrics(records, records="count(*)")
    if not metrics["records"]:
        return lines.drop("line")
    records = records.join(_find_overlapping_records(records), "first", "left_anti")
    merged_lines = records.selectExpr("explode(sequence(first, last)) AS line")
    return (
        lookup_join(lines, merged_lines, "line", "left_anti", spread_by="line")
        .drop("line")
        .union(records.select("file", "text"))
    )


def _find_overlapping_records(records: DataFrame) -> DataFrame:
    """Return the starting line numbers of overlapping records to discard.

    One record's last line may also parse as another's first. In such a chain, every second record is
    discarded to match a sequential parser.
    """
    overlapping = records.join(
        records.selectExpr("last AS first"), "first", "left_semi"
    )
    file_window = "OVER (PARTITION BY file ORDER BY first)"
    chain_starts = overlapping.selectExpr(
        "file",
        "first",
        f"if(lag(last) {file_window} <=> first, NULL, first) AS chain_start",
    )
    chains = chain_starts.selectExpr(
        "file", "first", f"max(chain_start) {file_window} AS chain"
    )
    numbered = chains.selectExpr(
        "first", "row_number() OVER (PARTITION BY file, chain ORDER BY first) AS place"
    )
    return numbered.filter("place % 2 = 1").select("first")
