"""Write query results to files."""

import uuid

from pyspark.sql import DataFrame

from viewmart.sources import files
from viewmart.sources.scratch import cached

# Read/write options that preserve every value on a round trip, including padded or multi-line text and nulls.
FORMATS = {
    "parquet": {},
    "json": {"ignoreNullFields": "false"},
    "csv": {
        "header": "true",
        "multiLine": "true",
        "escape": '"',
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def write_result(rows: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Write the rows to the directory ``path`` and return a DataFrame that reads them back.

    An existing result is overwritten only after the new one is fully staged in ``<path>.pending-<id>``. The staging
    directory is kept if the job fails during the overwrite, so at least one complete result remains on disk: the one
    with a ``_SUCCESS`` file. If ``path`` holds anything but a result, raise ``FileExistsError`` without modifying it.
    """
    spark = rows.sparkSession
    options = FORMATS[file_format]
    result_file_count = files.count_glob_matches(
        spark, f"{path}/{{part-*,_SUCCESS,_temporary,.*.crc}}"
    )
    if (
        files.is_file(spark, path)
        or files.count_glob_matches(spark, f"{path}/*") > result_file_count
    ):
        raise FileExistsError(f"{path} holds something other than an earlier result")
    if result_file_count:
        _replace(rows, path, file_format)
    else:
        _save(rows, path, file_format)
    return spark.read.load(path, file_format, rows.schema, **options)


def _replace(rows: DataFrame, path: str, file_format: str) -> None:
    staging_dir = f"{path.rstrip('/')}.pending-{uuid.uuid4().hex}"
    file_system, staging_path = files.resolve_hadoop_path(
        rows.sparkSession, staging_dir
    )
    with cached(rows):
        try:
            _save(rows, staging_dir, file_format)
        except Exception:
            file_system.delete(staging_path, True)
            raise
        _save(rows, path, file_format)
    file_system.delete(staging_path, True)


def _save(rows: DataFrame, path: str, file_format: str) -> None:
    rows.write.save(path, file_format, mode="overwrite", **FORMATS[file_format])
