"""Resynchronize a star schema replica with its source."""

from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from viewmart.model import DIMENSIONS, STAR_TABLES, Table
from viewmart.operators.combine import run_concurrently
from viewmart.operators.difference import compare_tables
from viewmart.sources.scratch import scratch_scope
from viewmart.sources.store import (
    ANY_VIEW,
    StarStore,
    StoreError,
    is_stored_star,
    open_star,
)


@dataclass(frozen=True)
class TableDrift:
    """Counts of a table's ids that are missing from the replica, exist only in the replica, or have different values.

    ``newer`` counts the missing ids that are above the replica's high-water mark (its highest id).
    """

    missing: int
    surplus: int
    changed: int
    newer: int

    @property
    def total(self) -> int:
        return self.missing + self.surplus + self.changed


@dataclass(frozen=True)
class RepairResult:
    """The action applied to the replica and each table's drift before the repair."""

    action: Literal["unchanged", "appended", "rewritten"]
    drift: dict[str, TableDrift]


def repair_star(replica: StarStore, source_folder: str) -> RepairResult:
    """Synchronize the replica's five tables with the star schema in ``source_folder`` in a single commit.

    An identical replica is left unchanged. If it only lags behind, the newer rows are appended, so its totals can
    still be refreshed incrementally. Any other drift triggers a full reload, written alongside the old batches, with
    an empty quarantine. Readers see the previous version until the commit, and an interrupted repair can be rerun.

    Copied views keep the id of their source form, report or export line, so the replica does not ingest those
    records again. The source's quarantine and id mappings are not copied.
    """
    spark = replica.spark
    state = replica.state()
    replica_star = replica.open()
    source_dfs, exports = _read_source_snapshot(spark, source_folder)

    def measure_drift(table: Table, df: DataFrame) -> TableDrift:
        differences = compare_tables(
            df.select(*table.columns), replica_star.table(table), table.key
        ).differences
        diff_counts = (
            f"count_if(difference = '{kind}')"
            for kind in ("left_only", "right_only", "changed")
        )
        return TableDrift(
            *differences.selectExpr(
                *diff_counts, f"count_if(row_id > {state.highest_id(table)}L)"
            ).first()
        )

    with scratch_scope(spark):
        drifts = run_concurrently(
            spark,
            [
                partial(measure_drift, *pair)
                for pair in zip(STAR_TABLES, source_dfs.values())
            ],
        )
    drift_by_table = {table.name: drift for table, drift in zip(STAR_TABLES, drifts)}
    if not any(drift.total for drift in drifts):
        return RepairResult("unchanged", drift_by_table)

    if is_incremental := all(drift.newer == drift.total for drift in drifts):
        lagging = (table for table in source_dfs if drift_by_table[table.name].newer)
        source_dfs = {
            table: source_dfs[table].filter(f"{table.key} > {state.highest_id(table)}L")
            for table in lagging
        }
    batch = replica.begin_append() if is_incremental else replica.begin_reload()
    run_concurrently(
        spark, [partial(batch.write, table, df) for table, df in source_dfs.items()]
    )
    batch.state.exports = list(dict.fromkeys([*batch.state.exports, *exports]))
    batch.commit()
    return RepairResult("appended" if is_incremental else "rewritten", drift_by_table)


def _read_source_snapshot(
    spark: SparkSession, folder: str
) -> tuple[dict[Table, DataFrame], list[str]]:
    """Read a consistent snapshot of the source's tables, in ``STAR_TABLES`` order, and its merged export fingerprints."""
    if not is_stored_star(spark, folder):
        star = open_star(spark, folder)
        return {table: star.table(table) for table in STAR_TABLES}, []
    source = StarStore(spark, folder)
    state = source.state()
    tables = {
        table: source.rows_added(table, through_batch=state.batch)
        for table in (*DIMENSIONS, ANY_VIEW)
    }
    if source.state().edition != state.edition:
        raise StoreError(
            f"the star in {folder} was replaced while it was being opened; run the repair again"
        )
    return tables, state.exports
