"""Shared streaming utilities: query startup and a base class for incrementally maintained tables."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from viewmart.functions.expressions import is_in
from viewmart.model import Table
from viewmart.sources import files
from viewmart.sources.incremental import IncrementalTable
from viewmart.sources.scratch import materialize, scratch_scope
from viewmart.sources.tables import read_table_stream
from viewmart.star import Star


def start_stream(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None = None,
):
    """Start a query that passes each micro-batch and its ID to ``handler``.

    The handler must be idempotent, because a batch can be replayed after a restart. With a trigger ``interval``
    such as ``"1 minute"``, the query runs indefinitely; otherwise it stops after processing all available data.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            handler(batch_df, batch_id)

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()


def day_partition_filter(df: DataFrame) -> str:
    """Return a SQL predicate that matches the ``day`` values in ``df`` and allows partition pruning."""
    days = [day for (day,) in df.select("day").distinct().collect()]
    return is_in("day", days) if days else "false"


class LiveTable(ABC):
    """A table in ``folder`` maintained by a streaming query. Restarting with the same folder resumes the query.

    Late rows are always counted, and executors hold no state. A redelivered row is identical to the original,
    so it has the same day. Deduplication keys are therefore partitioned by day, and a micro-batch reads only
    the partitions it affects. Dimensions come from ``star`` and stay fixed until the job is restarted.

    Subclasses define the source table (``feed``), the target table (``stored``), and its merge expressions
    (``combine``) and row filter (``keep``). ``once_by`` gives the names and types of the ``sightings`` columns
    that, together with ``day``, form the deduplication key.
    """

    feed: Table
    stored: Table
    combine: Mapping[str, str]
    keep = "true"
    once_by: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str, star: Star):
        self.spark = spark
        self.folder = folder
        self.star = star
        self.table = IncrementalTable(
            spark, f"{folder}/{self.stored.name}", self.stored, self.combine, self.keep
        )
        self._seen = IncrementalTable(
            spark, f"{folder}/seen", Table("seen", {"day": "date", **self.once_by}), {}
        )

    def follow(
        self,
        source_folder: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ):
        """Start or resume the job, streaming its source table from ``source_folder``."""
        return self.start(
            read_table_stream(self.spark, source_folder, self.feed, files_per_batch),
            interval,
        )

    def start(self, stream_df: DataFrame, interval: str | None = None):
        """Start or resume the job on any stream with the source schema. See ``start_stream`` for ``interval``."""
        checkpoint = f"{self.folder}/checkpoint"
        if self.table.version() >= 0 and not files.exists(self.spark, checkpoint):
            raise FileNotFoundError(
                f"{checkpoint} is gone, so rows would count twice; start in a new folder"
            )
        return start_stream(self.updates(stream_df), self._merge, checkpoint, interval)

    def updates(self, stream_df: DataFrame) -> DataFrame:
        """Apply stateless, row-level transformations to the source stream before micro-batch processing."""
        return stream_df

    def sightings(self, batch_df: DataFrame) -> DataFrame:
        """Transform a micro-batch into the rows to deduplicate on ``day`` and the ``once_by`` columns."""
        return batch_df

    def changes(self, batch_df: DataFrame) -> DataFrame:
        """Compute the changes to merge into the target table from a micro-batch's new rows."""
        return batch_df

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.once_by:
            self.table.merge(batch_id, self.changes(batch_df))
            return
        dedup_keys = ["day", *self.once_by]
        seen_df = self._seen.read().filter(day_partition_filter(batch_df))
        new_df = materialize(
            self.sightings(batch_df)
            .dropDuplicates(dedup_keys)
            .join(seen_df, dedup_keys, "left_anti")
        )
        # Record the keys last, so a replay after a failure between the two writes treats the same rows as new.
        self.table.merge(batch_id, self.changes(new_df))
        self._seen.merge(batch_id, new_df)
