"""Tokenise batches of text into words and hashed word shingles."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The multiplier and shift of the SplitMix64 finaliser's first step.
_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SHIFT = np.uint64(30)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat array of words and each text's offsets into it."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    offsets = np.append(0, np.cumsum(is_word))[token_lists.offsets.to_numpy()]
    return tokens.dictionary_encode().filter(is_word), offsets


def iter_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes, after lowercasing ASCII letters.

    A text with fewer than ``shingle_size`` words produces one shingle, and a text with no words produces none.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    hashes = hash_words(words.dictionary)[words.indices.to_numpy()]
    shingles = hash_ngrams(hashes, shingle_size)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if end - start >= shingle_size:
            sorted_shingles = np.sort(shingles[start : end - shingle_size + 1])
            yield sorted_shingles[
                np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
            ]
        else:
            yield hash_ngrams(hashes[start:end], max(end - start, 1))


def hash_words(words: pa.Array) -> np.ndarray:
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Compute one hash per sliding window of ``n`` word hashes."""
    ngram_hashes = np.zeros(max(len(word_hashes) - n + 1, 0), np.uint64)
    for offset in range(n):
        ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)]
        ngram_hashes *= _MULTIPLIER
        ngram_hashes ^= ngram_hashes >> _SHIFT
    return ngram_hashes.view(np.int64)
