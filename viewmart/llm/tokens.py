"""Encode batches of text as token ids using a tokenizer file from the ``tokenizers`` library."""

import os
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from viewmart.llm.words import split_words

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_REMEMBERED_BYTES = 48 << 20
_WORDS_PER_CALL = 4096
_CLOSING_MARKS = list(".,;:!?")
_PROBE = " Two words,\tIT'S\r\n\x0b\x0c'd  12 \u0301é . Here. And; so: Go! Why? "


class TextEncoder:
    """Encode full texts without adding special tokens.

    If the tokenizer drops whitespace, ignores case and splits off punctuation, a text can be encoded by
    concatenating the token ids of its words. Since words repeat, their ids are then stored in a bounded cache,
    which is several times faster. When broadcast, the encoder ships its vocabulary to the executors, and each
    worker reuses the cache across all of its tasks in the job.
    """

    def __init__(self, path: str | None = None):
        self._definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER
        ).read_text("utf-8")
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's offsets into them. Null texts produce no tokens."""
        texts = texts.cast(pa.string()).fill_null("")
        encoded = (
            self._encode_by_words(texts)
            if self._works_by_words
            else self._encode_each(texts, per_call=1)
        )
        return encoded.flatten().to_numpy(), encoded.offsets.to_numpy()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _works_by_words(self) -> bool:
        return self._encode_by_words(pa.array([_PROBE])) == self._encode_each(
            pa.array([_PROBE]), per_call=1
        )

    def _encode_by_words(self, texts: pa.Array) -> pa.ListArray:
        words, offsets = split_words(texts)
        parts = pa.concat_arrays(
            _split_trailing_punctuation(words.dictionary)
        ).dictionary_encode()
        interleaved_ids = self._recall(parts.dictionary).take(
            parts.indices.to_numpy().reshape(2, -1).T.ravel()
        )
        return _concat_lists(
            _concat_lists(interleaved_ids, np.arange(0, len(parts) + 1, 2)).take(
                words.indices
            ),
            offsets,
        )

    def _encode_each(self, texts: pa.Array, per_call: int) -> pa.ListArray:
        batches = batched(texts.to_numpy(zero_copy_only=False), per_call)
        encoded = (
            self._tokenizer.encode_batch_fast(list(batch), add_special_tokens=False)
            for batch in batches
        )
        chunks = (
            pa.array([encoding.ids for encoding in batch], self._word_ids.type)
            for batch in encoded
        )
        return pa.concat_arrays([self._word_ids[:0], *chunks])

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up or encode distinct words. A full cache keeps the earliest words, which include the frequent ones."""
        indices = np.full(len(words) + 1, -1)
        indices[pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()] = (
            np.arange(len(self._words))
        )
        indices = indices[:-1]
        cache_misses = words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(cache_misses))
        word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_each(cache_misses, _WORDS_PER_CALL)]
        )
        if self._words.nbytes + self._word_ids.nbytes < _REMEMBERED_BYTES:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, cache_misses]),
                word_ids,
            )
        return word_ids.take(indices)


def _split_trailing_punctuation(words: pa.Array) -> list[pa.Array]:
    """Split one trailing punctuation mark off alphabetic words and lowercase A-Z. Leave other words unchanged."""
    last_chars = pc.utf8_slice_codeunits(words, -1)
    prefixes = pc.utf8_slice_codeunits(words, 0, -1)
    has_punctuation = pc.and_(
        pc.is_in(last_chars, pa.array(_CLOSING_MARKS)), pc.utf8_is_alpha(prefixes)
    )
    stems = pc.if_else(has_punctuation, prefixes, words)
    return [
        pc.if_else(pc.utf8_is_alpha(stems), pc.ascii_lower(stems), stems),
        pc.if_else(has_punctuation, last_chars, ""),
    ]


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)
