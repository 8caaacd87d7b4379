"""Detect licences and licence notices using conditional compression.

Each text is split into overlapping blocks, in several sizes to suit short and long templates. A block that shares
enough word bigrams with a template is compressed once without a dictionary and once with each template of its size
class as a raw Zstandard dictionary. More bytes saved means more overlap with the template. Compression is insensitive
to a changed version number or an added "not", so high-scoring templates are then aligned with the block word by word.

A licence is confirmed only if its wording matches. Any extra words in its sentences are reported as differences.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from viewmart.llm.license_templates import EQUIVALENTS, TEMPLATES, Template
from viewmart.llm.word_alignment import Alignment, find_alignments
from viewmart.llm.workers import with_text_results

CONFIRMING_VERDICTS = ("exact", "equivalent")

_WORD = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)*")
_ITEM_NUMBER = re.compile(r"^\d+(?=\. )", re.MULTILINE)
_SENTENCE_END = re.compile(r"[.!?][\"'”’)\]]*+[\s<]|\n[^\n]*+\n")
_MIN_SAVING = 0.25
# The fast strategy with a target length leaves literals uncompressed, so only matches affect the output size.
_MATCH_ONLY_ZSTD_PARAMS = {
    "strategy": zstandard.STRATEGY_FAST,
    "target_length": 1,
    "min_match": 4,
    "hash_log": 12,
}

_NOTICES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "end": pa.int32(),
            "license": pa.string(),
            "verdict": pa.string(),
            "saving": pa.float64(),
            "differences": pa.list_(
                pa.struct({"expected": pa.string(), "found": pa.string()})
            ),
        }
    )
)


class Notice(NamedTuple):
    start: int
    end: int
    license: str
    verdict: str
    saving: float
    differences: list[tuple[str, str]]


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    keep_text: bool = True,
) -> DataFrame:
    """Add or replace ``notices``: every licence notice in the full text, in order, with its span in code points.

    A notice matches a template with up to 25% of its words edited, ignoring case, punctuation and line breaks.
    Its ``verdict`` is "exact", or "equivalent" if all its ``differences`` are known spelling variants. Otherwise the
    reported licence is only the closest match, and the verdict is "partial" for an excerpt and "altered" for the rest.
    An otherwise confirmed licence is "restricted" if the text also contains every word of a rider, such as "Not for
    commercial use", in order. The rider is also reported as a notice.
    ``saving`` is the bytes saved by the template, as a fraction of the bytes it saves when compressing itself.

    Rows are scanned independently, and empty input gives empty output. A null or empty text has no notices.
    """
    scanner = documents.sparkSession.sparkContext.broadcast(NoticeScanner(templates))

    def scan_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [list(scanner.value.scan(text.as_py() or "")) for text in texts],
                _NOTICES_TYPE,
            )
        ]

    return with_text_results(
        documents, scan_batch, pa.schema({"notices": _NOTICES_TYPE}), keep_text
    )


class _TemplateDictionary:
    """A template's compression dictionary. A match has at most ``reach`` words and at least ``min_pairs`` shared bigrams."""

    def __init__(self, template: Template, baseline: zstandard.ZstdCompressor):
        self.template = template
        self.words = _words(template.text)
        self.max_edits = len(self.words) // 4
        self.reach = 1 << (len(self.words) + self.max_edits).bit_length()
        self.min_pairs = len(self.words) - 1 - 2 * self.max_edits
        self.equivalents = {
            *EQUIVALENTS,
            *((number, "") for number in _ITEM_NUMBER.findall(template.text)),
        }
        content = _encode_padded_block(self.words)
        self._compressor = _compressor(
            zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
        )
        self._own_saving = max(
            len(baseline.compress(content)) - len(self._compressor.compress(content)), 1
        )

    def saving(self, block: bytes, baseline_size: int) -> float:
        return (
            baseline_size - len(self._compressor.compress(block))
        ) / self._own_saving


class _TemplateMatch(NamedTuple):
    alignment: Alignment
    saving: float
    dictionary: _TemplateDictionary

    @property
    def merit(self) -> tuple:
        """Ranking key: matched minus mismatched words, with ties broken by fewer edits and then higher saving."""
        return (
            len(self.dictionary.words) - 2 * self.alignment.edits,
            -self.alignment.edits,
            self.saving,
        )


class NoticeScanner:
    """Detects licence notices in a single text."""

    def __init__(self, templates: Sequence[Template] = TEMPLATES):
        if too_short := [
            template.license for template in templates if len(_words(template.text)) < 2
        ]:
            raise ValueError(
                f"the templates of {', '.join(too_short)} need at least two words"
            )
        self._templates = templates

    def scan(self, text: str) -> Iterator[Notice]:
        """Yield notices in text order, keeping the highest-ranked match wherever matches overlap."""
        words = _words(text)
        is_matched, selected = bytearray(len(words)), []
        for match in sorted(
            self._fits(words), key=lambda match: match.merit, reverse=True
        ):
            first, end, *_ = match.alignment
            if is_matched.find(1, first, end) < 0:
                is_matched[first:end] = b"\1" * (end - first)
                selected.append(match)
        if selected:
            expander = _SentenceExpander(text, words, is_matched)
            has_rider = any(
                match.dictionary.template.is_rider and not match.alignment.edits
                for match in selected
            )
            yield from (expander.notice(match, has_rider) for match in sorted(selected))

    @cached_property
    def _plain(self) -> zstandard.ZstdCompressor:
        return _compressor(None)

    @cached_property
    def _dictionaries(self) -> list[_TemplateDictionary]:
        return [
            _TemplateDictionary(template, self._plain) for template in self._templates
        ]

    @cached_property
    def _holders(self) -> dict[tuple[str, str], list[_TemplateDictionary]]:
        bigram_index = defaultdict(list)
        for dictionary in self._dictionaries:
            for bigram in set(pairwise(dictionary.words)):
                bigram_index[bigram].append(dictionary)
        return bigram_index

    def _candidate_blocks(self, words: list[str]) -> list[tuple[int, int]]:
        """Return (reach, word offset) for each candidate block of ``2 * reach`` words.

        An edit changes at most two bigrams, so this filter has no false negatives.
        """
        bigram_counts = Counter(
            (dictionary, position // dictionary.reach - lookback)
            for position, dictionaries in enumerate(
                map(self._holders.get, pairwise(words))
            )
            if dictionaries
            for dictionary in dictionaries
            for lookback in (0, 1)
        )
        candidates = (
            block
            for block, count in bigram_counts.items()
            if count >= block[0].min_pairs
        )
        return sorted(
            {
                (dictionary.reach, index * dictionary.reach)
                for dictionary, index in candidates
                if index >= 0
            }
        )

    def _fits(self, words: list[str]) -> Iterator[_TemplateMatch]:
        for reach, offset in self._candidate_blocks(words):
            block_words = words[offset : offset + 2 * reach]
            for saving, dictionary in self._ranked(
                _encode_padded_block(block_words), reach
            ):
                for match in find_alignments(
                    dictionary.words, block_words, dictionary.max_edits
                ):
                    is_truncated = (
                        match.first == 0 < offset
                        or len(block_words) == match.end < len(words) - offset
                    )
                    if not is_truncated:
                        yield _TemplateMatch(
                            Alignment(
                                match.first + offset, match.end + offset, *match[2:]
                            ),
                            saving,
                            dictionary,
                        )

    def _ranked(
        self, block: bytes, reach: int
    ) -> list[tuple[float, _TemplateDictionary]]:
        """Return the templates whose saving on the block is at least ``_MIN_SAVING``, highest first."""
        baseline_size = len(self._plain.compress(block))
        savings = (
            (entry.saving(block, baseline_size), entry)
            for entry in self._dictionaries
            if entry.reach == reach
        )
        return sorted(
            (pair for pair in savings if pair[0] >= _MIN_SAVING),
            key=lambda pair: -pair[0],
        )


class _SentenceExpander:
    """Expands matches to sentence boundaries, stopping at words covered by other matches."""

    def __init__(self, text: str, words: list[str], is_matched: bytearray):
        self._text = text
        self._words = words
        self._is_explained = is_matched
        self._spans = [match.span() for match in _WORD.finditer(text)]

    def notice(self, match: _TemplateMatch, has_rider: bool) -> Notice:
        template, (first, end, _, differences) = (
            match.dictionary.template,
            match.alignment,
        )
        is_line, left = template.text.rstrip()[-1] not in ".:!", first
        while (
            left
            and not self._is_explained[left - 1]
            and not self._breaks_before(left, is_line)
        ):
            left -= 1
        right = self._sentence_end(end, is_line)
        if (
            template.subject
            and right < len(self._words)
            and not self._is_explained[right]
        ):
            next_end = self._sentence_end(right + 1, is_line)
            right = (
                next_end if template.subject in self._words[right:next_end] else right
            )

        before, after = (
            ("", " ".join(self._words[start:stop]))
            for start, stop in ((left, first), (end, right))
        )
        differences = list(filter(any, (before, *differences, after)))
        if not match.dictionary.equivalents.issuperset(differences):
            verdict = "altered"
        elif template.is_excerpt:
            verdict = "partial"
        elif has_rider and template.is_listed and not template.is_rider:
            verdict = "restricted"
        else:
            verdict = "equivalent" if differences else "exact"
        span = self._spans[left][0], self._spans[right - 1][1]
        return Notice(*span, template.license, verdict, match.saving, differences)

    def _sentence_end(self, index: int, is_line: bool) -> int:
        while (
            index < len(self._words)
            and not self._is_explained[index]
            and not self._breaks_before(index, is_line)
        ):
            index += 1
        return index

    def _breaks_before(self, index: int, is_line: bool) -> bool:
        """Check for a sentence boundary: end punctuation, a blank line, or a line break before a capitalised word."""
        start, end = self._spans[index]
        gap = self._text[self._spans[index - 1][1] : start]
        return (
            bool(_SENTENCE_END.search(gap))
            or "\n" in gap
            and (is_line or self._text[start:end].istitle())
        )


def _words(text: str) -> list[str]:
    return " ".join(_WORD.findall(text)).lower().split()


def _encode_padded_block(words: list[str]) -> bytes:
    """Encode words with trailing padding, since Zstandard skips matching in the last bytes of a block or dictionary."""
    return f" {' '.join(words)} !#$%&()*+".encode()


def _compressor(
    dictionary: zstandard.ZstdCompressionDict | None,
) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(**_MATCH_ONLY_ZSTD_PARAMS)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
