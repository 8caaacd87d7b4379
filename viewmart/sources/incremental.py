"""A keyed Parquet table whose upsert cost scales with the size of the change rather than the table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession

from viewmart.functions.expressions import named_columns
from viewmart.model import Table
from viewmart.sources.files import Journal
from viewmart.sources.tables import conform_to_schema, empty_table

_MIN_SEGMENTS_TO_COMPACT = 4
_RETAINED_FOLDERS = 8


class IncrementalTable:
    """A merge-on-read table: each merge writes one segment, and reads aggregate rows by key across segments.

    ``aggregates`` maps each value column to an aggregate expression, such as a sum or max; the other columns form
    the key. Aggregated rows that fail the ``keep`` predicate are dropped. Segments are sorted by key and
    partitioned by ``day`` if that column exists, so reads filtered by key or day can skip data.

    A segment is compacted with the newer ones only once their total size reaches its own, so both the rewrites
    per row and the segment count are logarithmic. Folders of compacted segments are retained for a while to
    protect in-flight readers, then reused. Merges recorded under a different ``series`` are ignored, so the
    table resets when its source does.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table: Table,
        aggregates: Mapping[str, str],
        keep: str = "true",
        series: str = "",
    ):
        self._spark = spark
        self._folder = folder
        self._table = table
        self._combine = aggregates
        self._keep = keep
        self._series = series
        self._keys = [name for name in table.columns if name not in aggregates]
        self._journal = Journal(spark, folder)

    def version(self) -> int:
        """Return the last merged version, or -1 if nothing has been merged."""
        return self._progress()["version"]

    def read(self) -> DataFrame:
        segments = self._progress()["segments"]
        df = self._scan(segments)
        return self._combined(df) if len(segments) > 1 else df

    def read_parts(self) -> DataFrame:
        """Return the rows without aggregating across segments, so callers can filter them first."""
        return self._scan(self._progress()["segments"])

    def merge(self, version: int, changes_df: DataFrame) -> None:
        """Upsert the changes, unless this version or a later one has already been merged."""
        progress = self._progress()
        if version <= progress["version"]:
            return
        segments = progress["segments"]
        retired_ids = progress["resting"]
        segment_id = (
            retired_ids.pop(0)
            if len(retired_ids) > _RETAINED_FOLDERS
            else len(segments) + len(retired_ids)
        )
        compact_from = _count_segments_to_keep([size for _, size in segments])
        size = self._write(
            segment_id,
            conform_to_schema(changes_df, self._table).unionByName(
                self._scan(segments[compact_from:])
            ),
        )
        retired_ids += [compacted_id for compacted_id, _ in segments[compact_from:]]
        segments[compact_from:] = [(segment_id, size)]
        self._journal.record(
            {
                "series": self._series,
                "version": version,
                "segments": segments,
                "resting": retired_ids,
            }
        )

    def _progress(self) -> dict:
        entry = self._journal.latest()
        return (
            entry
            if entry and entry["series"] == self._series
            else {"version": -1, "segments": [], "resting": []}
        )

    def _path(self, segment_id: int) -> str:
        return f"{self._folder}/segment={segment_id}"

    def _write(self, segment_id: int, df: DataFrame) -> int:
        df = self._combined(df)
        observation = Observation()
        partition_cols = [name for name in self._keys if name == "day"]
        df = (
            df.hint("rebalance", *partition_cols) if partition_cols else df
        ).sortWithinPartitions(*partition_cols, *self._keys)
        writer = df.observe(observation, *named_columns(size="count(*)")).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(
            self._path(segment_id), mode="overwrite", partitionBy=partition_cols
        )
        return observation.get["size"]

    def _scan(self, segments: list[tuple[int, int]]) -> DataFrame:
        paths = [self._path(segment_id) for segment_id, size in segments if size]
        if not paths:
            return empty_table(self._spark, self._table)
        reader = self._spark.read.schema(self._table.ddl).option(
            "basePath", self._folder
        )
        return reader.parquet(*paths).select(*self._table.columns)

    def _combined(self, df: DataFrame) -> DataFrame:
        """Aggregate by key and apply ``keep``. A no-op without value columns, where callers must ensure unique keys."""
        return (
            df.groupBy(*self._keys)
            .agg(*named_columns(**self._combine))
            .filter(self._keep)
            if self._combine
            else df
        )


def _count_segments_to_keep(sizes: list[int]) -> int:
    """Return how many of the oldest segments to exclude from compaction."""
    candidates = range(len(sizes) - _MIN_SEGMENTS_TO_COMPACT + 1)
    return next((i for i in candidates if sizes[i] <= sum(sizes[i + 1 :])), len(sizes))
