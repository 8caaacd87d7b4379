"""Count occurrences of any number of short phrases in a corpus without shuffling its tokens."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from viewmart.functions.expressions import named_columns
from viewmart.llm.words import hash_ngrams, hash_words, split_words
from viewmart.llm.workers import map_batches
from viewmart.sources.scratch import materialize_with_metrics

LONGEST_PHRASE = 3
WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"

_FILTER_BYTES_PER_PHRASE = 32
_MAX_FILTER_BYTES = 1 << 22


def count_phrases(documents: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return each distinct ``phrase`` of up to three words with its ``occurrences`` across all texts.

    Words are case-insensitive runs of letters and digits, compared by 64-bit hash. A size-bounded bitmap filter is
    broadcast instead of the phrases. Its false positives are also counted, then dropped by the final join.
    """

    def add_phrase_hash(batch: pa.RecordBatch) -> pa.RecordBatch:
        word_hashes, offsets = _tokenize_and_hash(batch["phrase"])
        phrase_hashes = np.zeros(len(batch), np.int64)
        for n in range(1, LONGEST_PHRASE + 1):
            has_n_words = np.diff(offsets) == n
            phrase_hashes[has_n_words] = hash_ngrams(word_hashes, n)[
                offsets[:-1][has_n_words]
            ]
        return batch.append_column("code", pa.array(phrase_hashes))

    hashed_phrases = map_batches(
        phrases.select("phrase").distinct(), add_phrase_hash, "phrase string, code long"
    )
    hashed_phrases, metrics = materialize_with_metrics(
        hashed_phrases, phrases="count(*)"
    )
    if not metrics["phrases"]:
        return hashed_phrases.selectExpr("phrase", "0L AS occurrences")
    size = min(
        1 << (_FILTER_BYTES_PER_PHRASE * metrics["phrases"]).bit_length(),
        _MAX_FILTER_BYTES,
    )
    bitmap = documents.sparkSession.sparkContext.broadcast(
        _build_bitmap(hashed_phrases, size)
    )

    def count_ngrams(batch: pa.RecordBatch) -> pa.RecordBatch:
        word_hashes, offsets = _tokenize_and_hash(batch["text"])
        candidates = []
        for n in range(1, LONGEST_PHRASE + 1):
            ngram_hashes = hash_ngrams(word_hashes, n)
            starts = np.flatnonzero(
                bitmap.value[(ngram_hashes >> 3) & (size - 1)] >> (ngram_hashes & 7) & 1
            )
            candidates.append(
                ngram_hashes[
                    starts[
                        starts + n
                        <= offsets[np.searchsorted(offsets, starts, side="right")]
                    ]
                ]
            )
        return pa.record_batch(
            list(np.unique(np.concatenate(candidates), return_counts=True)),
            names=["code", "count"],
        )

    partial_counts = map_batches(
        documents.select("text"), count_ngrams, "code long, count long"
    )
    totals = partial_counts.groupBy("code").agg(
        *named_columns(occurrences="sum(count)")
    )
    return hashed_phrases.join(totals, "code", "left").selectExpr(
        "phrase", "coalesce(occurrences, 0) AS occurrences"
    )


def _tokenize_and_hash(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    cleaned = pc.replace_substring_regex(
        texts.cast(pa.string()), rf"[^{WORD_CHARACTERS} \n]+", " "
    )
    words, offsets = split_words(cleaned)
    return (
        hash_words(pc.utf8_lower(words.dictionary))[words.indices.to_numpy()],
        offsets,
    )


def _build_bitmap(hashed_phrases: DataFrame, size: int) -> np.ndarray:
    grouped_by_byte = hashed_phrases.groupBy(
        *named_columns(place=f"int(shiftright(code, 3) & {size - 1})")
    )
    nonzero_bytes = grouped_by_byte.agg(
        *named_columns(bits="bit_or(shiftleft(1, int(code & 7)))")
    ).toArrow()
    bitmap = np.zeros(size, np.uint8)
    bitmap[nonzero_bytes["place"].to_numpy()] = nonzero_bytes["bits"].to_numpy()
    return bitmap
