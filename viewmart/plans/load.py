"""Create and bulk load the star schema."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from viewmart.functions.expressions import literal, named_columns
from viewmart.ingest.keys import assign_keys
from viewmart.model import (
    DAMAGED_RECORDS,
    DIMENSIONS,
    EXPORTS,
    FACT_VIEW,
    STAR_TABLES,
    Table,
)
from viewmart.operators.combine import count_rows, run_concurrently, union_all
from viewmart.quality.screening import validate_export, validate_lines
from viewmart.sources import files
from viewmart.sources.scratch import scratch_scope
from viewmart.sources.store import BOOKKEEPING_COLUMNS, StarStore
from viewmart.sources.tables import empty_table
from viewmart.sources.text_export import read_text_export


@dataclass(frozen=True)
class LoadResult:
    loaded: int
    rejected: int


def create_star(store: StarStore) -> None:
    """Replace the store's contents with five empty, typed tables."""
    store.replace({table: empty_table(store.spark, table) for table in STAR_TABLES})


def describe_star(store: StarStore) -> DataFrame:
    """Return one row per column of each table in the store's folder, with its data type and the table's row count."""
    spark = store.spark

    def describe_table(file_name: str) -> DataFrame:
        df = spark.read.parquet(f"{store.folder}/{file_name}").drop(
            *BOOKKEEPING_COLUMNS
        )
        columns = (
            f"({position}, {literal(name)}, {literal(dtype)})"
            for position, (name, dtype) in enumerate(df.dtypes, 1)
        )
        return df.agg(*named_columns(row_count="count(*)")).selectExpr(
            f"{literal(file_name.removesuffix('.parquet'))} AS table_name",
            f"inline(array({', '.join(columns)})) AS (position, column_name, data_type)",
            "row_count",
        )

    file_names = [
        name
        for name in files.list_names(spark, store.folder)
        if name.endswith(".parquet")
    ]
    return union_all(
        run_concurrently(spark, [partial(describe_table, name) for name in file_names])
    )


def load_star(
    store: StarStore,
    export: Mapping[Table, DataFrame],
    corrupt_records: DataFrame | None = None,
    line_counts: Mapping[Table, int] | None = None,
) -> None:
    """Replace the star schema with a bulk export's valid rows, preserving their ids, and quarantine the rest.

    The previous version stays readable during the load and remains current if the load fails.
    ``corrupt_records`` holds the export's unparseable records, which are quarantined in the same commit.
    ``line_counts`` is passed to ``validate_export``.
    """
    with scratch_scope(store.spark):
        validated = validate_export(export, line_counts)
        batch = store.begin_reload()

        def write_tables() -> None:
            run_concurrently(
                store.spark,
                [
                    partial(batch.write, table, validated[table].passed)
                    for table in DIMENSIONS
                ],
            )
            batch.write(FACT_VIEW, validated[FACT_VIEW].passed)

        quarantine_writes = [
            partial(batch.quarantine, EXPORTS[table], validated[table].refused)
            for table in STAR_TABLES
        ]
        if corrupt_records is not None:
            quarantine_writes.append(
                partial(batch.quarantine, DAMAGED_RECORDS, corrupt_records)
            )
        run_concurrently(store.spark, [write_tables, *quarantine_writes])
    batch.commit()


def load_text_export(store: StarStore, folder: str, text_format: str) -> DataFrame:
    """Run ``load_star`` on a CSV or JSON Lines export and return loaded, rejected and corrupt row counts per table.

    Corrupt records do not fail the load or reserve an id. They are quarantined under ``DAMAGED_RECORDS``.
    """
    with scratch_scope(store.spark):
        export = read_text_export(store.spark, folder, text_format)
        load_star(store, export.lines, export.damaged, export.line_counts)
    state = store.state()
    corrupt_records = store.quarantined(DAMAGED_RECORDS)

    def get_load_counts(table: Table, source: Table) -> DataFrame:
        corrupt_flags = corrupt_records.filter(
            f"table_name = {literal(source.name)}"
        ).selectExpr("true AS is_damaged")
        return corrupt_flags.union(store.quarantined(source).selectExpr("false")).agg(
            *named_columns(
                table_name=literal(table.name), loaded_rows=f"{state.row_count(table)}L"
            ),
            *named_columns(
                rejected_rows="count_if(NOT is_damaged)",
                damaged_rows="count_if(is_damaged)",
            ),
        )

    return union_all(
        get_load_counts(table, source) for table, source in EXPORTS.items()
    )


def load_table(
    store: StarStore, table: Table, input_df: DataFrame, keep_ids: bool = False
) -> LoadResult:
    """Append valid input rows to one table, assigning new ids in line order, and quarantine the rest.

    Rows are not deduplicated, so loading the same input twice appends it twice. With ``keep_ids``, rows keep their
    source ids, which feeds may already reference, and a row whose id already exists is rejected.
    """
    if table.also_unique:
        raise ValueError(
            f"{table.name} grows by itself as new dates arrive and takes no deliveries"
        )
    batch = store.begin_append()
    with scratch_scope(store.spark):
        star = store.open()
        validated = validate_lines(input_df, table, star.table, ignore_key=not keep_ids)
        rejected = validated.refused
        if keep_ids:
            new_rows, conflicts = (
                validated.passed.join(star.table(table), table.key, how)
                for how in ("anti", "semi")
            )
            rejected = rejected.unionByName(
                conflicts.selectExpr("*", f"'unique:{table.key}' AS failed_rules")
            )
        else:
            new_rows = assign_keys(
                validated.passed, batch.state.highest_id(table), table.key, ["line_id"]
            )
        writes = [
            partial(batch.write, table, new_rows),
            partial(batch.quarantine, EXPORTS[table], rejected),
        ]
        result = LoadResult(*run_concurrently(store.spark, writes))
    batch.commit()
    return result


def build_load_report(store: StarStore, export: Mapping[Table, DataFrame]) -> DataFrame:
    """Return each table's input row count, stored row count and the difference between them."""
    star = store.open()
    input_counts = count_rows(
        {table.name: export[table] for table in STAR_TABLES}
    ).toDF("table_name", "input_rows")
    loaded_counts = count_rows(
        {table.name: star.table(table) for table in STAR_TABLES}
    ).toDF("table_name", "loaded_rows")
    return input_counts.join(loaded_counts, "table_name").selectExpr(
        "*", "input_rows - loaded_rows AS rejected_rows"
    )


def get_quarantined_lines(store: StarStore) -> DataFrame:
    """Return the table name, line id and failed rules of each quarantined export row."""
    return union_all(
        store.quarantined(export).selectExpr(
            f"{literal(export.name)} AS table_name", "line_id", "failed_rules"
        )
        for export in EXPORTS.values()
    )
