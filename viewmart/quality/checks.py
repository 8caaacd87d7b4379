"""Count schema constraint violations in a bulk export or a stored star.

Every check returns table_name, rule_name and violations, with one row per rule even when it has no violations.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from viewmart.functions.expressions import literal, named_columns
from viewmart.model import DIMENSIONS, EXPORTS, FACT_VIEW, Table
from viewmart.operators.combine import union_all

Tables = Mapping[Table, DataFrame]
TableNames = Mapping[Table, str]

EXPORT_NAMES = {table: export.name for table, export in EXPORTS.items()}
STAR_NAMES = {table: table.name for table in EXPORTS}


def check_not_null(tables: Tables, names: TableNames = EXPORT_NAMES) -> DataFrame:
    """Count nulls per required column. Empty strings are not treated as null."""
    return union_all(
        _build_violation_report(
            names[table],
            df,
            {column: f"count_if({column} IS NULL)" for column in table.mandatory},
        )
        for table, df in tables.items()
    )


def check_domains(tables: Tables, names: TableNames = EXPORT_NAMES) -> DataFrame:
    """Count values outside their column's domain. Nulls pass, and strings must match exactly."""
    return union_all(
        _build_violation_report(
            names[table],
            df,
            {
                column: f"count_if(NOT ({rule}))"
                for column, rule in table.domains.items()
            },
        )
        for table, df in tables.items()
        if table.domains
    )


def check_unique(tables: Tables, names: TableNames = EXPORT_NAMES) -> DataFrame:
    """Count duplicates per unique column: a value that occurs three times counts as two. Nulls are ignored."""
    return union_all(
        _build_violation_report(
            names[table],
            df,
            {
                column: f"count({column}) - count(DISTINCT {column})"
                for column in table.unique
            },
        )
        for table, df in tables.items()
    )


def check_foreign_keys(tables: Tables, names: TableNames = EXPORT_NAMES) -> DataFrame:
    """Count views whose non-null user, title, device or date key has no matching dimension row.

    Foreign and primary keys of all four dimensions go through one aggregation, so the fact table is scanned once
    and partial aggregation reduces a hot or heavily duplicated key to one row per task before the shuffle.
    """
    keys = [dimension.key for dimension in DIMENSIONS]
    foreign_keys = tables[FACT_VIEW].selectExpr(
        f"posexplode(array({', '.join(keys)})) AS (dimension, id)", "false AS defines"
    )
    primary_keys = (
        tables[dimension].selectExpr(
            f"{index} AS dimension", f"{dimension.key} AS id", "true AS defines"
        )
        for index, dimension in enumerate(DIMENSIONS)
    )
    grouped_keys = (
        union_all([foreign_keys, *primary_keys])
        .filter("id IS NOT NULL")
        .groupBy("dimension", "id")
    )
    orphan_keys = grouped_keys.agg(
        *named_columns(uses="count(*)", is_defined="bool_or(defines)")
    ).filter("NOT is_defined")
    count_exprs = {
        key: f"coalesce(sum(uses) FILTER (WHERE dimension = {index}), 0)"
        for index, key in enumerate(keys)
    }
    return _build_violation_report(names[FACT_VIEW], orphan_keys, count_exprs)


CHECKS = {
    "null": check_not_null,
    "domain": check_domains,
    "unique": check_unique,
    "reference": check_foreign_keys,
}


def run_checks(
    tables: Tables,
    names: TableNames = EXPORT_NAMES,
    kinds: Iterable[str] = tuple(CHECKS),
) -> DataFrame:
    """Run the selected checks and union their results, with a rule_kind column identifying each check."""
    return union_all(
        CHECKS[kind](tables, names).selectExpr(f"{literal(kind)} AS rule_kind", "*")
        for kind in kinds
    )


def _build_violation_report(
    table_name: str, df: DataFrame, count_exprs: Mapping[str, str]
) -> DataFrame:
    stack_args = ", ".join(f"{literal(rule)}, {rule}" for rule in count_exprs)
    return df.agg(*named_columns(**count_exprs)).selectExpr(
        f"{literal(table_name)} AS table_name",
        f"stack({len(count_exprs)}, {stack_args}) AS (rule_name, violations)",
    )
