"""Row-level validation of an export against the schema's constraints.

Rules are named ``kind:column``. The kinds are ``null``, ``domain``, ``reference`` and ``unique``.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from viewmart.functions.expressions import concat_matching_names
from viewmart.model import DIMENSIONS, FACT_VIEW, Table
from viewmart.operators.combine import run_concurrently
from viewmart.operators.skew import (
    HotKeys,
    SkewProbe,
    lookup_join_many,
    with_group_minimum,
)
from viewmart.sources.scratch import materialize

PASSED = "failed_rules = ''"
FAILED = "failed_rules != ''"


@dataclass(frozen=True)
class ValidationResult:
    """Valid and rejected rows. Rejected rows list every violation in ``failed_rules``, sorted and comma-separated."""

    passed: DataFrame
    refused: DataFrame


def validate_export(
    export: Mapping[Table, DataFrame], line_counts: Mapping[Table, int] | None = None
) -> dict[Table, ValidationResult]:
    """Validate all five tables. Dimensions go first, because a view must reference four valid dimension rows.

    Tables with an entry in ``line_counts`` skip the row count scan.
    """
    results, line_counts = {}, line_counts or {}

    def validate_table(table: Table) -> None:
        count = line_counts.get(table)
        results[table] = validate_lines(
            export[table], table, lambda parent: results[parent].passed, count=count
        )

    # Hot keys are cached, so skew detection on the fact table can run concurrently with dimension validation.
    fact_probe = _build_skew_probe(
        export[FACT_VIEW], FACT_VIEW, line_counts.get(FACT_VIEW)
    )
    find_hot_keys = partial(HotKeys.find, fact_probe, [FACT_VIEW.key])
    run_concurrently(
        export[FACT_VIEW].sparkSession,
        [find_hot_keys, *(partial(validate_table, table) for table in DIMENSIONS)],
    )
    validate_table(FACT_VIEW)
    return results


def validate_lines(
    lines: DataFrame,
    table: Table,
    get_parent_rows: Callable[[Table], DataFrame],
    ignore_key: bool = False,
    count: int | None = None,
) -> ValidationResult:
    """Validate input rows for ``table``. Only the ids and failed rules of rejected rows are materialized.

    ``get_parent_rows`` returns the valid rows of each referenced table. Among otherwise valid rows with a
    duplicate unique key, the lowest ``line_id`` passes; invalid rows are excluded from the uniqueness check.
    ``ignore_key`` skips the primary key checks, for example when new ids will be assigned.
    ``count`` is the number of input rows, if known.
    """
    failures = materialize(
        _find_failed_lines(
            lines,
            table,
            get_parent_rows,
            ignore_key,
            _build_skew_probe(lines, table, count),
        )
    )
    return ValidationResult(
        lines.join(failures, "line_id", "left_anti"), lines.join(failures, "line_id")
    )


def _build_skew_probe(lines: DataFrame, table: Table, count: int | None) -> SkewProbe:
    """Build a single hot key probe covering every column that may be used as a shuffle key."""
    keys = [*table.unique, *(parent.key for parent in table.parents)]
    return SkewProbe(lines, count, [key for key in keys if key in lines.columns])


def _find_failed_lines(
    lines: DataFrame,
    table: Table,
    get_parent_rows: Callable[[Table], DataFrame],
    ignore_key: bool,
    probe: SkewProbe,
) -> DataFrame:
    ignored = {table.key} if ignore_key else set()
    violations = {
        f"null:{column}": f"{column} IS NULL"
        for column in table.mandatory
        if column not in ignored
    }
    violations |= {
        f"domain:{column}": f"({rule}) IS FALSE"
        for column, rule in table.domains.items()
    }

    parents = {parent.key: get_parent_rows(parent) for parent in table.parents}
    lookups = {
        key: parent_df.selectExpr(key, f"true AS _has_{key}")
        for key, parent_df in parents.items()
    }
    violations |= {
        f"reference:{key}": f"{key} IS NOT NULL AND _has_{key} IS NULL"
        for key in parents
    }
    df = lookup_join_many(lines, lookups, "left", spread_by="line_id", probe=probe)

    # Prune to the unique columns and validation status before shuffling to detect duplicates.
    unique_keys = [column for column in table.unique if column not in ignored]
    valid_line_expr = "if(broken = '', line_id, NULL) AS sound_line"
    df = df.selectExpr(
        "line_id",
        *unique_keys,
        f"{concat_matching_names(violations)} AS broken",
        valid_line_expr,
    )
    for column in unique_keys:
        df = with_group_minimum(
            df,
            [column],
            "sound_line",
            f"first_{column}",
            spread_by="line_id",
            probe=probe,
        )
    unique_violations = (
        concat_matching_names(
            {
                f"unique:{column}": f"sound_line > first_{column}"
                for column in unique_keys
            }
        )
        if unique_keys
        else "''"
    )
    return df.selectExpr(
        "line_id", f"concat(broken, {unique_violations}) AS failed_rules"
    ).filter(FAILED)
