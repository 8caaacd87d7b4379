"""Read declared tables from a folder, where each is a Parquet file or directory named ``<table>.parquet``."""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from viewmart.model import EXPORTS, STAR_TABLES, Table
from viewmart.sources import files

_MAX_DRIVER_FOOTER_READS = 8

# A SQL literal at the upper end of each type's range.
_SENTINEL_VALUES = {
    "bigint": f"{2**63 - 1}L",
    "int": f"{2**31 - 1}",
    "double": "1.7e308D",
    "date": "DATE'9999-12-31'",
    "string": "'\U0010ffff'",
}


class SchemaError(ValueError):
    """Raised when a required table or column is missing."""


def table_path(folder: str, table: Table) -> str:
    return f"{folder}/{table.file_name}"


def read_table(
    spark: SparkSession, folder: str, table: Table, where: str | None = None
) -> DataFrame:
    """Read a table with its declared schema. ``where`` may also reference partition columns.

    Raises ``SchemaError`` if any file is missing a column, which Spark would otherwise silently fill with nulls.
    """
    path = table_path(folder, table)
    if not files.exists(spark, path):
        raise SchemaError(f"table {table.name} is missing from {folder}")
    df = spark.read.schema(table.ddl).parquet(path)
    for uri in _files_to_check(df, path, table, where):
        if missing_columns := files.find_missing_columns(spark, uri, table.columns):
            raise SchemaError(
                f"table {table.name} lacks columns: {', '.join(missing_columns)} (in {uri})"
            )
    return _select_declared_columns(df.filter(where) if where else df, table)


def read_export(
    spark: SparkSession, folder: str, tables: Iterable[Table] = STAR_TABLES
) -> dict[Table, DataFrame]:
    """Read a bulk export's tables, keyed by target star table, without validating their rows."""
    return {table: read_table(spark, folder, EXPORTS[table]) for table in tables}


def read_table_stream(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a streaming file source. Files may be added but never rewritten."""
    read_table(spark, folder, table)
    path = table_path(folder, table)
    reader = spark.readStream.schema(table.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, path):
        # A streaming file source accepts a directory or glob pattern, but not a plain file path.
        path = f"{folder}/{{{table.name}.parquet}}"
    return _select_declared_columns(reader.parquet(path), table)


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in table.columns.items()
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns in order and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in table.columns.items()
        )
    )


def _files_to_check(
    df: DataFrame, path: str, table: Table, where: str | None
) -> Iterator[str]:
    """Yield the file URIs to validate: all if there are few, otherwise the first and any that may lack a column.

    Executors search for sentinel values that Spark uses as defaults for missing columns. A valid file's statistics
    rule those out, so only its footer is read. Feed timestamps have no sentinel and are checked for nulls instead.
    """
    first_files = files.list_first_files(df, _MAX_DRIVER_FOOTER_READS + 1)
    if len(first_files) <= _MAX_DRIVER_FOOTER_READS:
        yield from first_files
        return
    yield first_files[0]
    sentinels = {
        name: _SENTINEL_VALUES[data_type]
        for name, data_type in table.columns.items()
        if data_type in _SENTINEL_VALUES
    }
    schema = StructType()
    for name, value in sentinels.items():
        schema.add(name, df.schema[name].dataType, metadata={"EXISTS_DEFAULT": value})
    with_defaults_df = (
        df.sparkSession.read.schema(schema).parquet(path).filter(where or "true")
    )
    sentinel_rows_df = with_defaults_df.filter(
        " OR ".join(f"{name} = {value}" for name, value in sentinels.items())
    )
    uris_df = sentinel_rows_df.select("_metadata.file_path")
    for name in table.columns.keys() - sentinels.keys():
        uris_df = uris_df.union(
            df.filter(where or "true")
            .filter(f"{name} IS NULL")
            .select("_metadata.file_path")
        )
    yield from (uri for (uri,) in uris_df.distinct().toLocalIterator())


def _select_declared_columns(df: DataFrame, table: Table) -> DataFrame:
    return df if df.columns == list(table.columns) else df.selectExpr(*table.columns)
