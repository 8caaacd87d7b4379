"""Reconcile two star schemas, such as a replica and its source, row by row."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from viewmart.functions.expressions import literal, named_columns
from viewmart.model import STAR_TABLES, Table
from viewmart.operators.combine import run_concurrently, union_all
from viewmart.operators.difference import compare_tables
from viewmart.sources.results import write_result
from viewmart.sources.scratch import scratch_scope
from viewmart.sources.store import open_star

_DIFF_TYPES = ("left_only", "right_only", "changed")


@dataclass(frozen=True)
class ReconciliationResult:
    """Row-level ``differences`` and a per-table ``summary`` of row counts and difference counts."""

    differences: DataFrame
    summary: DataFrame


def reconcile_stars(
    spark: SparkSession, left: str, right: str, output: str
) -> ReconciliationResult:
    """Compare the star schemas in two folders by primary key. Neither is modified or required to satisfy constraints.

    Each table's differing rows are written to ``<output>/<table>_differences`` with both sides' values, in the
    ``compare_tables`` format. Strings are compared exactly. Batches, file layout and row order are ignored.
    """
    stars = open_star(spark, left), open_star(spark, right)

    def reconcile_table(table: Table) -> tuple[DataFrame, DataFrame]:
        comparison = compare_tables(*(star.table(table) for star in stars), table.key)
        diff_df = write_result(
            comparison.differences, f"{output}/{table.name}_differences"
        )
        name = named_columns(table_name=literal(table.name))
        row_counts = named_columns(
            left_rows=f"{comparison.left_rows}L", right_rows=f"{comparison.right_rows}L"
        )
        diff_counts = named_columns(
            differences="count(*)",
            **{kind: f"count_if(difference = '{kind}')" for kind in _DIFF_TYPES},
        )
        return diff_df.select(
            *name, "row_id", "difference", "changed_columns"
        ), diff_df.agg(*name, *row_counts, *diff_counts)

    with scratch_scope(spark):
        results = run_concurrently(
            spark, [partial(reconcile_table, table) for table in STAR_TABLES]
        )
    return ReconciliationResult(*map(union_all, zip(*results)))
