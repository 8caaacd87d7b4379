"""Read text bulk exports, where each table is a file or directory named ``<table>.csv`` or ``<table>.json``.

Files are UTF-8, optionally compressed, with LF or CRLF line endings. Blank lines are skipped. CSV has the
declared columns in order, with an optional header. JSON has one flat object per line; missing fields are null.
Dates use YYYY-MM-DD. Malformed records are returned separately with their raw text and one of these ``failed_rules``:

    encoding        the record is not valid UTF-8
    structure       the record is truncated, incorrectly quoted, or has the wrong number of fields
    type:<column>   a value cannot be cast to its column's type; reported for each such column
    null:line_id    line_id, which defines the load order, is missing
    unique:line_id  line_id is duplicated; all records that share it are rejected
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from viewmart.functions.expressions import literal, named_columns, concat_matching_names
from viewmart.model import DAMAGED_RECORDS, EXPORTS, Table
from viewmart.operators.combine import run_concurrently, union_all
from viewmart.operators.skew import lookup_join
from viewmart.sources import csv_records, files
from viewmart.sources.scratch import materialize_with_metrics
from viewmart.sources.tables import SchemaError

TEXT_FORMATS = ("csv", "json")

_FLAT_JSON_PATTERN = r'\A\s*+\{(?:"(?:[^"\\]++|\\.)*+"|[^"{}\[\]]++)*+\}\s*+\z'
_HEADER_PATTERN = r'\A(?=.*line_id)"?[A-Za-z_]\w*+"?(?:,"?\w++"?)++\z'
_DATE_PATTERN = r"\A[+-]?\d{4,}-\d\d-\d\d\z"
# Patterns for extracting line_id from records that cannot be parsed.
_LINE_ID_PATTERNS = {
    "csv": r'\A"?(-?\d+)"?(?:,|\z)',
    "json": r'"line_id"\s*:\s*"?(-?\d+)',
}
_COUNT_EXPRS = {
    "intact": "count_if(failed_rules = '')",
    "damaged": "count_if(failed_rules != '')",
}


@dataclass(frozen=True)
class TextExport:
    """A parsed export: valid records and their counts, keyed by target star table, plus all ``DAMAGED_RECORDS``."""

    lines: Mapping[Table, DataFrame]
    damaged: DataFrame
    line_counts: Mapping[Table, int]


def read_text_export(spark: SparkSession, folder: str, text_format: str) -> TextExport:
    """Parse and materialize all five tables. Raises ``SchemaError`` for a missing table or mismatched header."""
    counts = {}

    def read(table: Table) -> tuple[DataFrame, DataFrame]:
        return read_text_table(
            spark,
            folder,
            EXPORTS[table],
            text_format,
            lambda count: counts.update({table: count}),
        )

    valid_dfs, malformed_dfs = zip(
        *run_concurrently(spark, [partial(read, table) for table in EXPORTS])
    )
    return TextExport(dict(zip(EXPORTS, valid_dfs)), union_all(malformed_dfs), counts)


def read_text_table(
    spark: SparkSession,
    folder: str,
    table: Table,
    text_format: str,
    on_count: Callable[[int], None] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return a table's valid records, cast to the declared types, and its malformed records.

    ``on_count`` is called with the number of valid records, which is computed during parsing.
    """
    if text_format not in TEXT_FORMATS:
        raise ValueError(f"the format must be one of {', '.join(TEXT_FORMATS)}")
    path = f"{folder}/{table.name}.{text_format}"
    if not files.exists(spark, path):
        raise SchemaError(f"table {table.name} is missing from {folder}")
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS turn",
        "value AS text",
    )
    parsed_df = (
        _parse_csv_values(lines_df, table)
        if text_format == "csv"
        else _parse_json_values(lines_df, table)
    )
    records_df = _cast_and_validate(parsed_df, table, _LINE_ID_PATTERNS[text_format])
    bad_header_file_expr = "min(if(failed_rules = 'header', file, NULL))"
    staged_df, metrics = materialize_with_metrics(
        _prepare_for_storage(records_df, table),
        foreign=bad_header_file_expr,
        **_COUNT_EXPRS,
    )
    if metrics["foreign"]:
        raise SchemaError(
            f"table {table.name} must have the columns {', '.join(table.columns)} (in {metrics['foreign']})"
        )

    id_counts_df = staged_df.filter("failed_rules = ''").groupBy("line_id").count()
    duplicate_ids_df, duplicate_metrics = materialize_with_metrics(
        id_counts_df.filter("count > 1"), ids="count(*)"
    )
    if duplicate_metrics["ids"]:
        failed_rules_expr = "if(failed_rules = '' AND count > 1, 'unique:line_id', failed_rules) AS failed_rules"
        joined_df = lookup_join(
            records_df,
            duplicate_ids_df,
            "line_id",
            "left",
            spread_by="text",
            probe=staged_df,
        )
        records_df = joined_df.selectExpr(
            *table.columns, "file", "text", failed_rules_expr
        )
        staged_df, metrics = materialize_with_metrics(
            _prepare_for_storage(records_df, table), **_COUNT_EXPRS
        )
    if on_count:
        on_count(metrics["intact"])
    malformed_df = (
        staged_df.filter("failed_rules != ''")
        if metrics["damaged"]
        else staged_df.limit(0)
    )
    malformed_df = malformed_df.selectExpr("*", f"{literal(table.name)} AS table_name")
    valid_df = staged_df.filter("failed_rules = ''")
    return valid_df.select(*table.columns), malformed_df.select(
        *DAMAGED_RECORDS.columns, "failed_rules"
    )


def _parse_csv_values(lines_df: DataFrame, table: Table) -> DataFrame:
    if "string" in table.columns.values():
        lines_df = csv_records.merge_multiline_records(lines_df, len(table.columns))
    records_df = _get_nonblank_records(lines_df).filter(
        f"""replace(text, '"') != {literal(",".join(table.columns))}"""
    )
    is_well_formed = csv_records.is_record_expr("text", len(table.columns))
    error_expr = f"CASE WHEN text RLIKE {literal(_HEADER_PATTERN)} THEN 'header' WHEN NOT {is_well_formed} THEN 'structure' END"
    fields_expr = f"if(fault IS NULL, {csv_records.split_fields_expr('text')}, NULL)"
    split_df = records_df.select(
        "*", *named_columns(fault=error_expr, fields=fields_expr)
    )
    value_exprs = {
        name: csv_records.unquote_expr(f"fields[{i}]")
        for i, name in enumerate(table.columns)
    }
    return split_df.select("file", "text", "fault", *named_columns(**value_exprs))


def _parse_json_values(lines_df: DataFrame, table: Table) -> DataFrame:
    schema = ", ".join(f"{name} string" for name in (*table.columns, "_corrupt"))
    options = (
        "map('columnNameOfCorruptRecord', '_corrupt', 'allowSingleQuotes', 'false')"
    )
    parsed_df = _get_nonblank_records(lines_df).selectExpr(
        "*", f"from_json(text, '{schema}', {options}) AS fields"
    )
    # Spark parses the first object on a line and ignores the rest, such as a second record after a missing newline.
    error_expr = f"if(fields._corrupt IS NULL AND text RLIKE {literal(_FLAT_JSON_PATTERN)}, NULL, 'structure') AS fault"
    return parsed_df.selectExpr("file", "text", error_expr, "fields.*")


def _get_nonblank_records(lines_df: DataFrame) -> DataFrame:
    stripped_df = lines_df.selectExpr(
        "file", r"if(endswith(text, '\r'), left(text, length(text) - 1), text) AS text"
    )
    return stripped_df.filter("trim(text) != ''")


def _cast_and_validate(
    parsed_df: DataFrame, table: Table, line_id_pattern: str
) -> DataFrame:
    """Cast the table's columns and return them with each record's file, raw text and ``failed_rules``."""
    casts = {
        name: f"try_cast({name} AS {data_type})"
        for name, data_type in table.columns.items()
    }
    date_columns = (
        name for name, data_type in table.columns.items() if data_type == "date"
    )
    casts |= {
        name: f"if({name} RLIKE {literal(_DATE_PATTERN)}, {casts[name]}, NULL)"
        for name in date_columns
    }
    failure_conditions = {
        f"type:{name}": f"{name} != '' AND {cast} IS NULL"
        for name, cast in casts.items()
    }
    failure_conditions["null:line_id"] = "coalesce(line_id, '') = ''"
    failed_rules_expr = f"if(is_valid_utf8(text), coalesce(fault, {concat_matching_names(failure_conditions)}), 'encoding')"
    fallback_id_expr = f"regexp_extract(text, {literal(line_id_pattern)})"
    casts["line_id"] = (
        f"try_cast(if(fault IS NULL, line_id, {fallback_id_expr}) AS BIGINT)"
    )
    return parsed_df.select(
        "file", "text", *named_columns(**casts, failed_rules=failed_rules_expr)
    )


def _prepare_for_storage(records_df: DataFrame, table: Table) -> DataFrame:
    """Keep the file and raw text for malformed records only. Invalid UTF-8 bytes become replacement characters."""
    if_malformed = "if(failed_rules = '', NULL, {})".format
    source_columns = named_columns(
        file=if_malformed("file"), raw_text=if_malformed("make_valid_utf8(text)")
    )
    return records_df.select(*table.columns, *source_columns, "failed_rules")
