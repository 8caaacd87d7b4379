"""Run Arrow functions on the executors in size-limited batches."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from contextlib import closing
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from viewmart.llm.corpus import pack_into_struct
from viewmart.session import apply_defaults
from viewmart.sources import files
from viewmart.sources.scratch import get_run_folder

# Keep batches small: tokenised text takes several times its original size in Python worker memory.
_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
_ship_library_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Make the library importable in Python workers, whether or not it is installed on the executors."""
    apply_defaults(spark, _BATCH_SETTINGS)
    with _ship_library_lock:
        _ship_library(spark)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each non-empty Arrow batch of ``df``.

    Workers are reused across tasks, and Arrow's default allocator would retain their peak memory. Each batch
    therefore uses the system allocator, and unused memory is released afterwards.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        default_pool = pa.default_memory_pool()
        pa.set_memory_pool(pa.system_memory_pool())
        try:
            for batch in filter(len, batches):
                yield func(batch)
                pa.system_memory_pool().release_unused()
        finally:
            pa.set_memory_pool(default_pool)
            default_pool.release_unused()

    prepare_workers(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def with_text_results(
    df: DataFrame,
    func: Callable[[pa.Array], list],
    result_schema: pa.Schema,
    keep_text: bool = True,
) -> DataFrame:
    """Add or replace the columns in ``result_schema`` by applying ``func`` to batches of the ``text`` column.

    Spark cannot prune columns from a worker's output, so pass ``keep_text=False`` if the text is no longer needed.
    """

    def append_results(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch["row"].field("text") if keep_text else batch["text"]
        return pa.record_batch(
            [batch["row"], *func(texts.cast(pa.string()))],
            names=["row", *result_schema.names],
        )

    packed = pack_into_struct(df.drop(*result_schema.names))
    if not keep_text:
        packed = packed.select(
            F.col("row").withField("text", F.lit("")).alias("row"), "row.text"
        )
    mapped = map_batches(
        packed,
        append_results,
        StructType([packed.schema["row"], *from_arrow_schema(result_schema)]),
    )
    unpacked = mapped.select("row.*", *result_schema.names)
    return unpacked if keep_text else unpacked.drop("text")


def build_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def _ship_library(spark: SparkSession) -> None:
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    zip_name = f"{package_dir.name}-library.zip"
    if not package_dir.is_dir() or any(
        path.endswith(zip_name) for path in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    file_system, zip_path = files.resolve_hadoop_path(
        spark, f"{get_run_folder(spark)}/{zip_name}"
    )
    with closing(file_system.create(zip_path)) as stream:
        stream.write(buffer.getvalue())
    sc.addPyFile(file_system.makeQualified(zip_path).toString())
