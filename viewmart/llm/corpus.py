"""Corpus table reader and helpers shared by the corpus operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmart.functions.expressions import literal, named_columns, uniform


def read_corpus(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table without enforcing a schema."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def pack_into_struct(rows: DataFrame, **extra_cols: str) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add ``extra_cols`` alongside it, avoiding name collisions."""
    return rows.select(F.struct("*").alias("row"), *named_columns(**extra_cols))


def bounded_sample(
    rows: DataFrame, key: str, size: int, total: int, seed: int = 0
) -> DataFrame:
    """Sample ``size`` of ``total`` rows by lowest key hash, prefiltering on a threshold to limit the shuffle."""
    hash_expr = uniform(seed, key)
    return (
        rows.filter(f"{hash_expr} * {total} < {2 * size + 100}")
        .orderBy(F.expr(hash_expr), key)
        .limit(size)
    )


def split_words(text: str) -> str:
    """Return a SQL expression that tokenizes ``text`` on ASCII whitespace. Null text yields an empty array."""
    return f"regexp_extract_all(coalesce({text}, ''), {literal(r'\S+')}, 0)"


def let(name: str, value: str, body: str) -> str:
    """Return a SQL expression that evaluates ``body`` with ``name`` bound to ``value``.

    A column alias would be inlined and recomputed inside lambdas.
    """
    return f"transform(array({value}), {name} -> {body})[0]"
