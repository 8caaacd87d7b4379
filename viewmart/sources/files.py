"""File system helpers built on the Hadoop FileSystem API, so they support any path Spark can read."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file or directory, or 0 if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def write_atomic(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically by renaming a hidden temp file, so readers never see partial content."""
    fs, target_path = resolve_hadoop_path(spark, path)
    _, temp_path = resolve_hadoop_path(
        spark, f"{target_path.getParent()}/.{target_path.getName()}.draft"
    )
    with closing(fs.create(temp_path, True)) as stream:
        stream.write(content)
    if not fs.rename(temp_path, target_path):
        # Unlike a local file system, HDFS needs the OVERWRITE option to rename onto an existing file.
        rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
        options = spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
        context.getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration()).rename(
            temp_path, target_path, options
        )


def reads_from(df: DataFrame, path: str) -> bool:
    """Return whether the table scanned by ``df`` is located at or under ``path``."""
    fs, hadoop_path = resolve_hadoop_path(df.sparkSession, path)
    input_paths = (
        _path_from_uri(df.sparkSession, uri) for uri in list_first_files(df, 1)
    )
    return any(
        f"{input_path}/".startswith(f"{fs.makeQualified(hadoop_path)}/")
        for input_path in input_paths
    )


def list_first_files(df: DataFrame, limit: int) -> list[str]:
    """Return up to ``limit`` input file URIs. Unlike ``DataFrame.inputFiles``, fetches only those from the JVM."""
    uris = df._jdf.inputFiles()
    return [uris[i] for i in range(min(limit, len(uris)))]


def find_missing_columns(
    spark: SparkSession, uri: str, columns: Iterable[str]
) -> list[str]:
    """Return the ``columns`` missing from a Parquet file. Reads the footer without running a Spark job."""
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(
        spark._jsc.hadoopConfiguration(), _path_from_uri(spark, uri)
    )
    file_schema = footer.getFileMetaData().getSchema()
    return [name for name in columns if not file_schema.containsField(name)]


def _path_from_uri(spark: SparkSession, uri: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        getattr(spark._jvm, "java.net.URI")(uri)
    )


class Journal:
    """A commit log of numbered JSON entries in ``<folder>/_journal``. The latest entry is the job's current state.

    Entries are committed by atomic rename, so an interrupted job never leaves a partial entry.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = f"{folder}/_journal"

    def latest(self) -> dict | None:
        if not (count := self._count()):
            return None
        fs, latest_path = resolve_hadoop_path(self._spark, self._path(count - 1))
        with closing(fs.open(latest_path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def record(self, entry: dict) -> None:
        fs, temp_path = resolve_hadoop_path(
            self._spark, f"{self._folder}/{uuid.uuid4().hex}.draft"
        )
        _, target_path = resolve_hadoop_path(self._spark, self._path(self._count()))
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(json.dumps(entry).encode())
        if not fs.rename(temp_path, target_path):
            raise OSError(
                f"could not record {target_path}; is another job writing there?"
            )

    def _path(self, index: int) -> str:
        return f"{self._folder}/{index:012d}.json"

    def _count(self) -> int:
        """Count the entries. They are numbered without gaps, so an exponential search avoids listing a long log."""

        def is_unused(index: int) -> bool:
            return not exists(self._spark, self._path(index))

        upper_bound = 1
        while not is_unused(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, upper_bound // 2, upper_bound - 1, key=is_unused
        )
