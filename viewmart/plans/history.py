"""Merge a historical export into the stored star schema, remapping its ids."""

import hashlib
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from viewmart.functions.expressions import literal, named_columns
from viewmart.ingest.keys import assign_keys
from viewmart.model import DIM_DATE, DIMENSIONS, EXPORTS, FACT_VIEW, STAR_TABLES, Table
from viewmart.operators.combine import run_concurrently, union_all
from viewmart.operators.skew import lookup_join_many
from viewmart.plans.append import AppendResult
from viewmart.quality.screening import validate_export
from viewmart.sources.scratch import materialize, scratch_scope
from viewmart.sources.store import EXPORTED_VIEW, Batch, StarStore


def backfill_history(
    store: StarStore, export: Mapping[Table, DataFrame]
) -> AppendResult:
    """Append an export's valid rows with new surrogate keys and remapped foreign keys, and quarantine the rest.

    Existing dates keep their ids. All five tables are committed in one batch, and the store records the
    export's content fingerprint, so reruns are idempotent. The returned counts cover views only.
    """
    fingerprint = _fingerprint_export(export)
    if fingerprint in (state := store.state()).exports:
        return AppendResult(0, 0, state.row_count(FACT_VIEW))
    with scratch_scope(store.spark):
        validated = validate_export(export)
        batch = store.begin_append()
        stored_days = (
            store.open()
            .dim_date.groupBy("full_date")
            .agg(*named_columns(star_id="min(date_id)"))
        )
        dim_writes = [
            partial(
                _append_dimension, batch, table, validated[table].passed, stored_days
            )
            for table in DIMENSIONS
        ]
        id_mappings = dict(zip(DIMENSIONS, run_concurrently(store.spark, dim_writes)))
        views = _with_new_ids(batch, FACT_VIEW, validated[FACT_VIEW].passed)
        writes = [
            partial(
                batch.write, EXPORTED_VIEW, _remap_foreign_keys(views, id_mappings)
            ),
            *(
                partial(batch.quarantine, EXPORTS[table], validated[table].refused)
                for table in reversed(STAR_TABLES)
            ),
        ]
        for table, mapping in (
            id_mappings | {FACT_VIEW: _select_id_mapping(views, FACT_VIEW)}
        ).items():
            writes.append(
                partial(
                    batch.map_ids,
                    table,
                    mapping.selectExpr("*", f"{literal(fingerprint)} AS export"),
                )
            )
        accepted_count, rejected_count, *_ = run_concurrently(store.spark, writes)
    batch.state.exports.append(fingerprint)
    batch.commit()
    return AppendResult(
        accepted_count, rejected_count, batch.state.row_count(FACT_VIEW)
    )


def _fingerprint_export(export: Mapping[Table, DataFrame]) -> str:
    """Return a content hash of the export that is independent of location, file layout and row order."""
    aggregates = named_columns(
        lines="count(*)",
        content="sum(CAST(xxhash64(to_json(struct(*))) AS DECIMAL(38)))",
    )
    summaries = union_all(
        export[table].select(*named_columns(name=literal(table.name)), *aggregates)
        for table in STAR_TABLES
    )
    return hashlib.sha256(
        repr(sorted(map(tuple, summaries.collect()))).encode()
    ).hexdigest()


def _append_dimension(
    batch: Batch, table: Table, lines: DataFrame, stored_days: DataFrame
) -> DataFrame:
    """Append rows to a dimension and return their ``export_id`` to ``star_id`` mapping."""
    existing_mappings = []
    if table is DIM_DATE:
        existing_mappings.append(
            lines.join(stored_days, "full_date").selectExpr(
                "date_id AS export_id", "star_id"
            )
        )
        lines = lines.join(stored_days, "full_date", "left_anti")
    new_rows = _with_new_ids(batch, table, lines)
    batch.write(table, new_rows)
    return materialize(
        union_all([_select_id_mapping(new_rows, table), *existing_mappings])
    )


def _with_new_ids(batch: Batch, table: Table, lines: DataFrame) -> DataFrame:
    renamed = lines.withColumnRenamed(table.key, "export_id")
    return assign_keys(renamed, batch.state.highest_id(table), table.key, ["line_id"])


def _select_id_mapping(df: DataFrame, table: Table) -> DataFrame:
    return df.selectExpr("export_id", f"{table.key} AS star_id")


def _remap_foreign_keys(
    views: DataFrame, id_mappings: Mapping[Table, DataFrame]
) -> DataFrame:
    lookups = {
        table.key: mapping.toDF(table.key, f"new_{table.key}")
        for table, mapping in id_mappings.items()
    }
    joined = lookup_join_many(views, lookups, spread_by="line_id")
    return joined.drop(*lookups).withColumnsRenamed(
        {f"new_{key}": key for key in lookups}
    )
