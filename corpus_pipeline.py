"""Pipeline that turns raw documents into packed training sequences, materializing each stage.

Every stage takes the session, the previous stage's output and the corpus directory. All stages except the last
preserve their input columns, regardless of name. Texts are never truncated, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmart.llm import jaccard_join, mixing, packing, secrets, toxicity
from viewmart.llm.corpus import pack_into_struct, read_corpus
from viewmart.sources.scratch import materialize_steps

# The corpus was just deduplicated, so avoid upsampling: rebalance the sources by dropping 10% of the tokens.
_MIX_RECIPE = mixing.MixRecipe(budget_share=0.9, max_epochs=1.0)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the labels in ``sf_dir``.

    Each row is scored on its own text, regardless of id. Rows with no words are kept.
    """
    model = toxicity.fit_toxicity(
        docs, read_corpus(spark, sf_dir, "labels").select("doc_id", "toxic")
    )
    scored = toxicity.score_toxicity(_pack_documents(docs), model)
    return _unpack_documents(scored.filter("NOT is_toxic"), docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% Jaccard similarity on five-word shingles).

    Duplicate rows are kept once. Rows with no words never match, and rows with a null id are kept.
    """
    return jaccard_join.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update n_chars. No rows are dropped, and null text stays null."""
    redacted = secrets.redact_secrets(secrets.scan_secrets(_pack_documents(docs)))
    if "n_chars" in docs.columns:
        n_chars = F.expr("if(size(secrets) > 0, length(text), row.n_chars)")
        redacted = redacted.withColumn(
            "row", F.col("row").withField("n_chars", n_chars)
        )
    return _unpack_documents(redacted, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the large sources to meet the token budget. Documents with no words are dropped.

    Null counts as a separate source. Rows with the same id and source (null-safe) are kept or dropped together.
    """
    return _unpack_documents(
        mixing.mix_sources(
            _pack_documents(docs).select("*", "row.source"), _MIX_RECIPE
        ),
        docs,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence.

    Each row is treated as a separate document, regardless of id. Null or empty text counts as one token.
    """
    return packing.build_packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage writes Parquet output that the next stage reads."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_steps(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _pack_documents(docs: DataFrame) -> DataFrame:
    """Expose doc_id and text, nesting the other columns in a struct so that operators cannot overwrite them."""
    metadata_columns = (
        F.col("row")[name].alias(name) for name in docs.drop("text").columns
    )
    return pack_into_struct(docs).select(
        "row.doc_id", "row.text", F.struct(*metadata_columns).alias("row")
    )


def _unpack_documents(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    return packed_df.select(
        *(
            name if name == "text" else F.col("row")[name].alias(name)
            for name in docs.columns
        )
    )
