"""Queries that apply each operator to the full corpus tables in a folder."""

from pyspark.sql import DataFrame, SparkSession

from viewmart.functions.expressions import named_columns, is_in
from viewmart.llm import (
    fingerprints,
    hard_negatives,
    jaccard_join,
    licenses,
    mixing,
    neighbours,
    packing,
    periodic_runs,
    personal_data,
    posting_lists,
    secrets,
    sharding,
    toxicity,
    warc,
)
from viewmart.llm.corpus import read_corpus
from viewmart.llm.spans import format_spans_sql
from viewmart.sources.scratch import new_scratch_folder


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to dictionary-compressed WARC archives, then read back the record metadata."""
    archive_folder = new_scratch_folder(spark, "archives")
    warc.write_archives(read_corpus(spark, folder, "pages"), archive_folder)
    records = warc.read_archives(spark, archive_folder)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document occurrence in a temperature-scaled mix of the sources."""
    return mixing.mixing_schedule(read_corpus(spark, folder, "documents"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to one of 256 shards."""
    shard_table = sharding.ShardTable.fill(
        f"shard-{shard_id:03d}" for shard_id in range(256)
    )
    return sharding.assign_shards(
        read_corpus(spark, folder, "documents"), "doc_id", shard_table
    )


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability per toxicity category and whether it is rejected as toxic."""
    documents = read_corpus(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(
        documents, read_corpus(spark, folder, "labels").select("doc_id", "toxic")
    )
    return toxicity.score_toxicity(documents, model, keep_text=False)


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint: a one-in-eight sample of its five-word shingles, as hexadecimal hashes."""
    sketches = fingerprints.with_sketch(read_corpus(spark, folder, "documents"))
    return sketches.select(
        "doc_id", *named_columns(fingerprint=fingerprints.fingerprint("sketch"))
    )


def link_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of documents linked by at least 85% Jaccard similarity on four-word shingles."""
    settings = jaccard_join.JoinSettings(shingle_words=4, min_similarity=0.85)
    return jaccard_join.link_components(
        read_corpus(spark, folder, "documents"), settings
    )


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's confirmed licenses, and all its notices formatted as license:verdict:start:end."""
    scanned = licenses.scan_licenses(
        read_corpus(spark, folder, "documents").select("doc_id", "text"),
        keep_text=False,
    )
    confirmed_licenses = f"filter(notices, notice -> {is_in('notice.verdict', licenses.CONFIRMING_VERDICTS)}).license"
    formatted_notice = (
        "concat_ws(':', notice.license, notice.verdict, notice.start, notice.end)"
    )
    summary_columns = named_columns(
        n_notices="CAST(size(notices) AS BIGINT)",
        licenses=f"array_join(sort_array(array_distinct({confirmed_licenses})), ',')",
        spans=f"array_join(transform(notices, notice -> {formatted_notice}), ',')",
    )
    return scanned.select("doc_id", *summary_columns)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the approximate top 20 other vectors by inner product for each vector whose id is divisible by 20."""
    vectors = read_corpus(spark, folder, "embeddings")
    index = posting_lists.build_index(vectors)
    query_vectors = vectors.filter("vec_id % 20 = 0")
    return neighbours.search(
        index, query_vectors, 20, neighbours.tune_pruning(index, query_vectors, 20)
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk with its position in a packed sequence of at most 4,096 tokens."""
    return packing.build_packing_plan(read_corpus(spark, folder, "documents"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret count per base rule, a digest of those spans, and the spans from all rules."""
    scanned = secrets.scan_secrets(
        read_corpus(spark, folder, "documents").select("doc_id", "text")
    )
    count_exprs = (
        f"CAST(size(filter(secrets, span -> span.rule = {rule_index})) AS BIGINT) AS n_{rule.kind}"
        for rule_index, rule in enumerate(secrets.BASE_RULES)
    )
    base_spans = format_spans_sql(
        f"filter(secrets, span -> span.rule < {len(secrets.BASE_RULES)})"
    )
    return scanned.selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({base_spans}, 256) AS base_sha256",
        f"{format_spans_sql('secrets')} AS spans",
    )


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII count per known format, a digest of those spans, and all detected spans."""
    documents = read_corpus(spark, folder, "documents").select("doc_id", "text")
    scanned = personal_data.find_personal_data(documents, keep_text=False).documents
    scanned = scanned.selectExpr(
        "*", "filter(personal_data, span -> span.by_format) AS base"
    )
    count_exprs = {
        f"n_{kind}": f"bigint(size(filter(base, span -> span.kind = '{kind}')))"
        for kind in personal_data.KINDS
    }
    summary_columns = named_columns(
        **count_exprs,
        base_sha256=f"sha2({format_spans_sql('base')}, 256)",
        spans=format_spans_sql("personal_data"),
    )
    return scanned.select("doc_id", *summary_columns)


def find_periodic_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's runs of consecutive repeats: the run count, the most repeated run, and digests."""
    return periodic_runs.summarize_runs(read_corpus(spark, folder, "documents"))


def mine_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Mine five positives, with three hard negatives each, for every vector whose id is divisible by 50."""
    return hard_negatives.mine_hard_negatives(
        read_corpus(spark, folder, "embeddings"), "vec_id % 50 = 0"
    )
