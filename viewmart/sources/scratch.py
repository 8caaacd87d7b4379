"""Store intermediate results in the cluster's shared checkpoint folder, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession

from viewmart.functions.expressions import named_columns
from viewmart.session import apply_defaults
from viewmart.sources import files

_RUN_NAME = f"viewmart-{uuid.uuid4().hex}"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_scoped_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def get_run_folder(spark: SparkSession) -> str:
    """Return this run's scratch folder, creating it if needed. It is deleted when the application exits."""
    folder = f"{_get_scratch_root(spark)}/{_RUN_NAME}"
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    return folder


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this run's scratch folder."""
    folder = f"{get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    if (scoped_folders := _scoped_scratch_folders.get()) is not None:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created inside the block on exit, so they do not accumulate in long-running jobs."""
    scoped_folders: list[str] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scoped_folders:
            fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
            fs.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back.

    This truncates lineage, pins values that depend on partitioning, and gives the join planner accurate sizes.
    """
    spark = rows.sparkSession
    folder = new_scratch_folder(spark, "table")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_with_metrics(
    rows: DataFrame, keep: str = "true", /, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Materialize the rows matching ``keep`` and return them with metrics observed over all rows in the same pass."""
    observation = Observation()
    return (
        materialize(
            rows.observe(observation, *named_columns(**aggregates)).filter(keep)
        ),
        observation.get,
    )


def materialize_steps(
    spark: SparkSession, run_steps: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize a multi-step job, keeping only the final result on disk.

    Each step's shuffle files are deleted once it is written. Intermediate scratch tables are deleted at the end.
    """
    folder = new_scratch_folder(spark, "table")
    applied_settings = apply_defaults(spark, _SHUFFLE_CLEANUP_SETTINGS)
    try:
        with scratch_scope(spark):
            result_df = run_steps()
            result_df.write.parquet(folder)
    finally:
        for name in applied_settings:
            spark.conf.unset(name)
    return spark.read.schema(result_df.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()
