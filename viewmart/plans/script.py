"""Run an analyst's SQL script against the star schema."""

import re
from collections.abc import Iterator
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from viewmart.operators.combine import run_concurrently
from viewmart.plans.portuguese import register_portuguese_names
from viewmart.sources.results import write_result
from viewmart.star import Star

_QUOTED_PATTERN = (
    r"""\b[rR](?:'[^']*'|"[^"]*")|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
)
_TOKEN_PATTERN = re.compile(rf"--[^\n]*|/\*|{_QUOTED_PATTERN}|\S", re.DOTALL)
_COMMENT_DELIMITER_PATTERN = re.compile(r"/\*|\*/")
_QUERY_NAME_PATTERN = re.compile(r"^\s*--\s*name:\s*(\w+)\s*$", re.MULTILINE)
_GROUP_BY_HINT = (
    "\nTo group by an id and show its name, list the name in GROUP BY as well;"
    " see most_viewed_titles in viewmart/plans/example_analysis.sql."
)


class ScriptError(ValueError):
    """Raised for an invalid script, before any output is written."""


def parse_named_statements(script: str) -> dict[str, str]:
    """Return a script's statements keyed by their ``-- name: x`` annotation, defaulting to ``query_<position>``."""
    statements = {}
    for position, statement in enumerate(_split_statements(script), 1):
        name = (
            name_match[1]
            if (name_match := _QUERY_NAME_PATTERN.search(statement))
            else f"query_{position:02d}"
        )
        if name in statements:
            raise ScriptError(f"two statements are named {name}")
        statements[name] = statement.strip()
    if not statements:
        raise ScriptError("the script holds no statement")
    return statements


def run_sql_script(
    star: Star, script: str, folder: str, file_format: str = "parquet"
) -> dict[str, DataFrame]:
    """Write the result of each query in the script to ``<folder>/<name>`` and return the stored results.

    Tables are registered under their English and Portuguese names. All statements are validated before any
    is executed, and non-query statements are rejected, so a script cannot modify the star schema.
    """
    spark = star.fact_view.sparkSession
    star.register()
    register_portuguese_names(star)
    results = {
        name: _compile_query(spark, name, statement)
        for name, statement in parse_named_statements(script).items()
    }
    writes = [
        partial(write_result, df, f"{folder}/{name}", file_format)
        for name, df in results.items()
    ]
    return dict(zip(results, run_concurrently(spark, writes)))


def _split_statements(script: str) -> Iterator[str]:
    """Split a script on semicolons outside comments and quotes, skipping empty and comment-only statements."""
    start, offset, has_code = 0, 0, False
    while token := _TOKEN_PATTERN.search(script, offset):
        offset = token.end()
        if token[0] == "/*":
            offset = _find_comment_end(script, token.start())
        elif token[0] == ";":
            if has_code:
                yield script[start : token.start()]
            start, has_code = offset, False
        elif not token[0].startswith("--"):
            has_code = True
    if has_code:
        yield script[start:]


def _find_comment_end(script: str, start: int) -> int:
    depth = 0
    for delimiter in _COMMENT_DELIMITER_PATTERN.finditer(script, start):
        depth += 1 if delimiter[0] == "/*" else -1
        if depth == 0:
            return delimiter.end()
    raise ScriptError("a comment is never closed")


def _compile_query(spark: SparkSession, name: str, statement: str) -> DataFrame:
    try:
        # Spark executes commands eagerly. Wrap the statement in parentheses so that only a query will parse.
        df = spark.sql(f"(\n{statement}\n)")
    except AnalysisException as error:
        hint = _GROUP_BY_HINT if error.getCondition() == "MISSING_AGGREGATION" else ""
        raise ScriptError(
            f"{name} is not a valid query: {str(error).strip().splitlines()[0]}{hint}"
        ) from error
    if len({column.lower() for column in df.columns}) < len(df.columns):
        raise ScriptError(f"{name} returns two columns of the same name")
    return df
