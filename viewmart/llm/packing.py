"""Bin-pack documents into training sequences, splitting only those that exceed the sequence length.

Only the histogram of chunk lengths, at most one row per length, is collected to the driver. The packing patterns
planned from it assign each chunk to a sequence by its rank among chunks of the same length.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmart.functions.expressions import named_columns
from viewmart.llm.corpus import pack_into_struct
from viewmart.llm.packing_patterns import Pattern, plan_patterns
from viewmart.llm.tokens import TextEncoder
from viewmart.llm.workers import map_batches
from viewmart.operators.ordering import number_rows
from viewmart.sources.scratch import materialize

SEQUENCE_TOKENS = 4096

_RUN_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def chunk_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 1,
) -> DataFrame:
    """Tokenize documents into chunks with doc_id, piece, start, length and ``ids`` (little-endian uint32 token ids).

    Each text is tokenized in full and followed by ``eos_id``, so a null or empty text is one token. Documents longer
    than ``capacity`` are split into full chunks and a remainder. Rows are chunked independently, even with a duplicate
    or null doc_id, and other columns are ignored. The tokenizer defaults to a file in ``$TOKENIZER_DIR``.
    """
    encoder = documents.sparkSession.sparkContext.broadcast(TextEncoder(tokenizer_path))

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, bounds = encoder.value.encode(batch["text"])
        ids = np.insert(ids, bounds[1:], eos_id).astype("<u4", copy=False)
        doc_lengths = np.diff(bounds).astype(np.int64) + 1
        chunk_counts = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
        chunk_indices = (
            np.arange(len(doc_indices))
            - (np.cumsum(chunk_counts) - chunk_counts)[doc_indices]
        )
        lengths = np.minimum(
            doc_lengths[doc_indices] - chunk_indices * capacity, capacity
        )
        offsets = np.append(0, np.cumsum(lengths) * ids.itemsize).astype(np.int32)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * capacity,
                "length": lengths,
                "ids": pa.Array.from_buffers(
                    pa.binary(),
                    len(doc_indices),
                    [None, *map(pa.py_buffer, (offsets, ids))],
                ),
            }
        )

    texts = documents.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "CAST(text AS STRING) AS text"
    )
    return map_batches(
        texts,
        chunk_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add or replace each chunk's ``sequence_id`` and ``offset``. Sequences are filled contiguously from offset 0.

    Chunks of equal length are ordered by a hash of doc_id and piece, so that adjacent documents in the corpus
    are not packed together. Other columns are preserved, and empty input gives empty output.
    """
    spark = chunks.sparkSession
    sort_columns = {
        "length": "CAST(length AS BIGINT)",
        "turn": "xxhash64(doc_id, piece)",
    }
    staged = materialize(
        pack_into_struct(chunks.drop("sequence_id", "offset"), **sort_columns)
    )
    valid_length = f"if(length BETWEEN 1 AND {capacity}, length, NULL)"
    histogram = dict(staged.groupBy(F.expr(valid_length)).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces are not between 1 and {capacity} tokens long"
        )
    runs = spark.createDataFrame(_build_run_table(plan_patterns(histogram, capacity)))
    ranked = number_rows(staged, ["length", "turn"], "rank", start=0)
    assigned = ranked.join(F.broadcast(runs), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )


def build_packing_plan(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Return packed chunks with an ``ids_crc32`` checksum in place of ``ids``, to avoid shuffling the token ids."""
    chunks = chunk_documents(documents, tokenizer_path, capacity)
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per sequence_id, keeping the chunks' ``doc_ids`` and ``offsets`` for masking."""
    ordered = packed.groupBy("sequence_id").agg(
        *named_columns(parts="sort_array(collect_list(struct(offset, doc_id, ids)))")
    )
    ids = "aggregate(parts, X'', (so_far, part) -> concat(so_far, part.ids)) AS ids"
    return ordered.selectExpr(
        "sequence_id", ids, "parts.doc_id AS doc_ids", "parts.offset AS offsets"
    )


def _build_run_table(patterns: list[Pattern]) -> pa.Table:
    """Build one row per pattern and length, mapping a range of chunks, ranked by length, to sequences and offsets.

    Each pattern exhausts a length or a configuration, so the table size is bounded by the capacity, not the corpus.
    """
    allocations, sequence_id = [], 0
    for pattern in patterns:
        offset = 0
        for length, copies in Counter(pattern.lengths).items():
            allocations.append((length, sequence_id, offset, copies, pattern.count))
            offset += length * copies
        sequence_id += pattern.count
    runs, rank = [], 0
    for length, sequence_id, offset, copies, count in sorted(allocations):
        runs.append((length, rank, rank + copies * count, copies, sequence_id, offset))
        rank += copies * count
    return pa.table(
        list(np.array(runs, np.int64).reshape(-1, len(_RUN_COLUMNS)).T),
        names=_RUN_COLUMNS,
    )
