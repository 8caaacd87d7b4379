"""Helpers for building small test corpora. All texts, ids and credentials are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

# Names that collide with the operators' internal columns and lambda variables.
CONFLICTING_COLUMNS = (
    "row",
    "block",
    "bit",
    "words",
    "start",
    "length",
    "digest",
    "region",
    "_salt",
    "terms",
    "size",
    "a.b",
)


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}x" for _ in range(num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = rng.choice(["", "the", f"e{seed}", f"{words[i]} f{seed}"])
    return " ".join(words)


def create_df(
    spark: SparkSession, rows: list[tuple], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return create_df(spark, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'kept' AS `{name}`" for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    assert set(df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS)).collect()) == {
        ("kept",) * len(CONFLICTING_COLUMNS)
    }


def stored(folder: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        Path(folder) / f"{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]
