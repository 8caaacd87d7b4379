"""On-disk storage for a star schema, written in atomic batches.

    <folder>/<table>.parquet/batch=<n>/             the first live batch is the initial load
    <folder>/quarantine/<input>.parquet/batch=<n>/  rejected input rows and the rules they failed
    <folder>/id_maps/<export>.parquet/batch=<n>/    mappings from merged exports' ids to star ids
    <folder>/_journal/                              commit log that tracks the live batches

Parquet has no multi-table transactions, so readers rely on the journal. They skip uncommitted batches,
whose ids and folders the next writer reuses, and batches replaced by a compaction or reload.
Concurrent writers are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from viewmart.functions.expressions import named_columns, is_in
from viewmart.model import (
    DAMAGED_RECORDS,
    DIMENSIONS,
    EXPORTS,
    FACT_VIEW,
    STAR_TABLES,
    SUBMISSIONS,
    WATCH_PROGRESS,
    Table,
)
from viewmart.operators.combine import run_concurrently
from viewmart.sources import files
from viewmart.sources.scratch import new_scratch_folder
from viewmart.sources.tables import (
    conform_to_schema,
    empty_table,
    read_table,
    table_path,
)
from viewmart.star import Star

# Each view keeps the id of its source form submission, player report or export line, which is used to detect
# duplicate deliveries. Compacted rows keep their original batch id in first_batch.
SUBMITTED_VIEW = FACT_VIEW.plus(submission_id="bigint")
REPORTED_VIEW = FACT_VIEW.plus(progress_id="bigint")
EXPORTED_VIEW = FACT_VIEW.plus(line_id="bigint")
ANY_VIEW = Table(
    FACT_VIEW.name,
    {**SUBMITTED_VIEW.columns, **REPORTED_VIEW.columns, **EXPORTED_VIEW.columns},
)
BOOKKEEPING_COLUMNS = (
    "batch",
    "first_batch",
    "submission_id",
    "progress_id",
    "line_id",
)

QUARANTINED_INPUTS = (*EXPORTS.values(), DAMAGED_RECORDS, SUBMISSIONS, WATCH_PROGRESS)


class StoreError(RuntimeError):
    """Raised when a folder has no complete stored star, or the given star cannot be written to it."""


@dataclass
class StarState:
    """The star's state as of a batch. Tracks row counts and max ids so that appends never scan the fact table.

    ``edition`` changes whenever the star is fully replaced. ``settled`` lists the batches that remained after the
    last compaction, ending with its output batch. ``exports`` holds the fingerprints of merged exports.
    ``retried`` maps each input to the last batch that revalidated its whole quarantine, superseding earlier ones.
    """

    edition: str
    batch: int = 0
    row_counts: dict[str, int] = field(default_factory=dict)
    highest_ids: dict[str, int] = field(default_factory=dict)
    settled: list[int] = field(default_factory=lambda: [0])
    exports: list[str] = field(default_factory=list)
    retried: dict[str, int] = field(default_factory=dict)

    @property
    def initial_batch(self) -> int:
        return self.settled[0]

    @property
    def live_batches(self) -> list[int]:
        return [*self.settled, *range(self.settled[-1] + 1, self.batch + 1)]

    @property
    def is_live(self) -> str:
        """SQL predicate that matches rows in live batches."""
        return f"({is_in('batch', self.settled)} OR batch > {self.settled[-1]} AND batch <= {self.batch})"

    def row_count(self, table: Table) -> int:
        return self.row_counts.get(table.name, 0)

    def highest_id(self, table: Table) -> int:
        return self.highest_ids.get(table.name, 0)


def open_star(spark: SparkSession, folder: str) -> Star:
    """Open the star in a folder: either a stored star as of its last committed batch, or five plain Parquet tables."""
    state = _read_state(spark, folder)
    return Star(
        partial(read_table, spark, folder, where=state.is_live if state else None)
    )


def is_stored_star(spark: SparkSession, folder: str) -> bool:
    return _read_state(spark, folder) is not None


def create_scratch_copy(
    spark: SparkSession, folder: str, tables: Iterable[Table] = STAR_TABLES
) -> StarStore:
    """Create a writable copy of the given star tables, so a job can run without modifying the original."""
    star = open_star(spark, folder)
    store = StarStore(spark, new_scratch_folder(spark, "star"))
    store.replace({table: star.table(table) for table in tables})
    return store


def _read_state(spark: SparkSession, folder: str) -> StarState | None:
    entry = files.Journal(spark, folder).latest()
    if entry is None:
        return None
    if entry.get("replacing"):
        raise StoreError(
            f"the star in {folder} is being replaced, or its replacement stopped and must be rerun"
        )
    return StarState(**entry)


class StarStore:
    """Read and write access to a star stored in a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.quarantine_folder = f"{folder}/quarantine"
        self.id_map_folder = f"{folder}/id_maps"
        self._own_folders: dict[str, int] = {}

    def open(self) -> Star:
        return open_star(self.spark, self.folder)

    def state(self) -> StarState:
        state = _read_state(self.spark, self.folder)
        if state is None:
            raise StoreError(
                f"{self.folder} holds no stored star; create, load or copy one there first"
            )
        return state

    def rows_added(
        self, table: Table, after_batch: int = -1, through_batch: int | None = None
    ) -> DataFrame:
        """Return the rows added in batches ``(after_batch, through_batch]``. Defaults to all committed rows."""
        df = self._scan(self.folder, table, self.state()).filter(
            f"batch > {after_batch}"
        )
        upper_bound_clause = (
            "" if through_batch is None else f" AND first_batch <= {through_batch}"
        )
        return df.filter(f"first_batch > {after_batch}{upper_bound_clause}").select(
            *table.columns
        )

    def quarantined(self, source: Table) -> DataFrame:
        """Return an input table's currently quarantined rows, with their latest ``failed_rules``."""
        return self._side_table(self.quarantine_folder, _quarantine_table(source))

    def id_map(self, table: Table) -> DataFrame:
        """Return a table's ``export_id`` to ``star_id`` mapping for each ``export`` fingerprint."""
        return self._side_table(self.id_map_folder, _id_map_table(table))

    def commits(self, max_per_trigger: int | None = None) -> DataFrame:
        """Return a streaming DataFrame with one (edition, batch) row per commit."""
        reader = self.spark.readStream.schema("edition string, batch int").option(
            "pathGlobFilter", "*.json"
        )
        return (
            reader.option("maxFilesPerTrigger", max_per_trigger)
            if max_per_trigger
            else reader
        ).json(f"{self.folder}/_journal")

    def begin_replace(self) -> Batch:
        """Start overwriting the star in place. The folder cannot be read until the batch is committed."""
        files.Journal(self.spark, self.folder).record({"replacing": True})
        self._own_folders.clear()
        batch = Batch(self, StarState(edition=uuid.uuid4().hex))
        for folder, table in self._stored_tables():
            if folder != self.folder:
                batch.store_rows(folder, table, empty_table(self.spark, table))
        return batch

    def begin_reload(self) -> Batch:
        """Start a full reload. Readers continue to see the old star until the batch is committed.

        The old batches then remain on disk for in-flight readers; see ``replaced_folders``.
        """
        try:
            batch_id = self.begin_append().state.batch
        except StoreError:
            return self.begin_replace()
        return Batch(
            self,
            StarState(edition=uuid.uuid4().hex, batch=batch_id, settled=[batch_id]),
        )

    def begin_append(self) -> Batch:
        """Start the next batch, first clearing any data left by an uncommitted one (facts before dimensions)."""
        state = self.state()
        state.batch += 1
        batch = Batch(self, state)
        for folder, table in self._stored_tables():
            if files.exists(self.spark, _batch_path(folder, table, state.batch)):
                batch.store_rows(folder, table, empty_table(self.spark, table))
        return batch

    def compact(self, threshold_bytes: int = 256 << 20) -> None:
        """Compact appended batches smaller than ``threshold_bytes`` into one new batch with few files.

        Row contents are unchanged, and the initial load and larger batches are not rewritten. Replaced batches
        remain on disk for in-flight readers; see ``replaced_folders``.
        """
        state = self.state()
        tables = self._stored_tables()

        def get_batch_size(batch_id: int) -> int:
            return sum(
                files.get_size_bytes(self.spark, _batch_path(*stored_table, batch_id))
                for stored_table in tables
            )

        small_batches = [
            batch_id
            for batch_id in state.live_batches[1:]
            if get_batch_size(batch_id) < threshold_bytes
        ]
        if len(small_batches) < 2:
            return
        batch = self.begin_append()

        def compact_table(folder: str, table: Table) -> None:
            df = self._scan(folder, table, state).filter(is_in("batch", small_batches))
            # Each small file's id range stays contiguous, so Parquet page statistics allow skipping without a sort.
            total_bytes = sum(
                files.get_size_bytes(self.spark, path)
                for path in self._folders_of(folder, table, small_batches)
            )
            num_partitions = (
                total_bytes // self.spark._jconf.filesMaxPartitionBytes() + 1
            )
            batch.store_rows(
                folder, table.plus(first_batch="int"), df.coalesce(num_partitions)
            )

        run_concurrently(
            self.spark,
            [
                partial(compact_table, *stored_table)
                for stored_table in tables
                if self._folders_of(*stored_table, small_batches)
            ],
        )
        batch.state.settled = sorted(set(batch.state.live_batches) - set(small_batches))
        batch.commit()

    def replaced_folders(self) -> list[str]:
        """Return the folders of batches that are no longer live. They can be deleted once in-flight readers finish."""
        state = self.state()
        replaced_batches = set(range(state.batch)) - set(state.live_batches)
        return [
            path
            for stored_table in self._stored_tables()
            for path in self._folders_of(*stored_table, replaced_batches)
        ]

    def remove_own_replaced(self) -> None:
        """Delete replaced folders created by this instance. Those from other runs are left for the owner to delete."""
        state = self.state()
        for path, batch_id in list(self._own_folders.items()):
            if batch_id < state.settled[-1] and batch_id not in state.settled:
                fs, hadoop_path = files.resolve_hadoop_path(self.spark, path)
                fs.delete(hadoop_path, True)
                del self._own_folders[path]

    def replace(self, tables: Mapping[Table, DataFrame]) -> None:
        """Overwrite the star with the given DataFrames, without validation. They must not read from this store."""
        for table, df in tables.items():
            if files.reads_from(df, table_path(self.folder, table)):
                raise StoreError(
                    f"{table.name} cannot be copied onto itself in {self.folder}"
                )
        batch = self.begin_replace()
        run_concurrently(
            self.spark,
            [partial(batch.write, table, df) for table, df in tables.items()],
        )
        batch.commit()

    def _stored_tables(self) -> list[tuple[str, Table]]:
        """Return the folder and definition of every table on disk, fact table first."""
        tables_by_folder = {
            self.folder: (ANY_VIEW, *DIMENSIONS),
            self.quarantine_folder: map(_quarantine_table, QUARANTINED_INPUTS),
            self.id_map_folder: map(_id_map_table, STAR_TABLES),
        }
        existing_folders = (
            folder for folder in tables_by_folder if files.exists(self.spark, folder)
        )
        listings = {
            folder: files.list_names(self.spark, folder) for folder in existing_folders
        }
        return [
            (folder, table)
            for folder in listings
            for table in tables_by_folder[folder]
            if table.file_name in listings[folder]
        ]

    def _folders_of(
        self, folder: str, table: Table, batch_ids: Collection[int]
    ) -> list[str]:
        path = table_path(folder, table)
        partition_names = {f"batch={batch_id}" for batch_id in batch_ids}
        return [
            f"{path}/{name}"
            for name in files.list_names(self.spark, path)
            if name in partition_names
        ]

    def _side_table(self, folder: str, table: Table) -> DataFrame:
        if not files.exists(self.spark, table_path(folder, table)):
            return empty_table(self.spark, table)
        state = self.state()
        min_batch = (
            state.retried.get(table.name, 0) if folder == self.quarantine_folder else 0
        )
        current_df = self._scan(folder, table, state).filter(
            f"batch >= {min_batch} AND first_batch >= {min_batch}"
        )
        return current_df.select(*table.columns)

    def _scan(self, folder: str, table: Table, state: StarState) -> DataFrame:
        df = self.spark.read.schema(f"{table.ddl}, first_batch int, batch int").parquet(
            table_path(folder, table)
        )
        return df.filter(state.is_live).withColumn(
            "first_batch", F.expr("coalesce(first_batch, batch)")
        )


class Batch:
    """A set of writes that become visible atomically on ``commit``. Different tables may be written concurrently."""

    def __init__(self, store: StarStore, state: StarState):
        self._store = store
        self.state = state

    def write(self, table: Table, rows: DataFrame) -> int:
        """Write this batch's rows to a star table and return the row count."""
        count, max_id = self.store_rows(self._store.folder, table, rows)
        if count:
            self.state.row_counts[table.name] = self.state.row_count(table) + count
            self.state.highest_ids[table.name] = max(
                max_id, self.state.highest_ids.get(table.name, max_id)
            )
        return count

    def quarantine(self, source: Table, rows: DataFrame) -> int:
        """Quarantine rejected input rows with their ``failed_rules`` and return the row count."""
        count, _ = self.store_rows(
            self._store.quarantine_folder, _quarantine_table(source), rows
        )
        return count

    def map_ids(self, table: Table, rows: DataFrame) -> None:
        """Write the (export, export_id, star_id) mappings for a star table."""
        self.store_rows(self._store.id_map_folder, _id_map_table(table), rows)

    def read(self, table: Table) -> DataFrame:
        """Read a table as it will appear after the commit."""
        return self._store._scan(self._store.folder, table, self.state).select(
            *table.columns
        )

    def commit(self) -> None:
        files.Journal(self._store.spark, self._store.folder).record(asdict(self.state))

    def store_rows(
        self, folder: str, table: Table, rows: DataFrame
    ) -> tuple[int, int | None]:
        """Write this batch's partition of any table in the store, and return its row count and max key."""
        spark = self._store.spark
        path = _batch_path(folder, table, self.state.batch)
        observation = Observation()
        rows = conform_to_schema(rows, table).observe(
            observation,
            *named_columns(row_count="count(*)", highest=f"max({table.key})"),
        )
        if not files.exists(spark, path):
            self._store._own_folders[path] = self.state.batch
        if self.state.batch > 0:
            rows.write.mode("overwrite").parquet(path)
        else:
            table_writer = rows.selectExpr("*", "0 AS batch").write.option(
                "partitionOverwriteMode", "static"
            )
            table_writer.parquet(
                table_path(folder, table), mode="overwrite", partitionBy="batch"
            )
        metrics = observation.get
        if self.state.batch == 0 and metrics["row_count"] == 0:
            # An empty partitioned write produces no files, so write an empty one to persist the schema.
            empty_table(spark, table).write.parquet(path)
        return metrics["row_count"], metrics["highest"]


def _batch_path(folder: str, table: Table, batch_id: int) -> str:
    return f"{table_path(folder, table)}/batch={batch_id}"


def _quarantine_table(source: Table) -> Table:
    return source.plus(failed_rules="string")


def _id_map_table(table: Table) -> Table:
    return Table(
        EXPORTS[table].name,
        {"export_id": "bigint", "star_id": "bigint", "export": "string"},
    )
