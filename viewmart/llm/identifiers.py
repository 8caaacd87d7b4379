"""Find identifiers in a text: PII recognised by its format, and candidates that need context to classify."""

from collections.abc import Callable, Iterator
from itertools import islice
from typing import NamedTuple

import regex

from viewmart.llm.phrases import LONGEST_PHRASE, WORD_CHARACTERS

_MIN_CANDIDATE_LENGTH = 5


class PiiFormat(NamedTuple):
    """A PII type, detected as the leftmost non-overlapping matches of ``pattern`` that pass ``is_valid``."""

    kind: str
    pattern: regex.Pattern
    is_valid: Callable[[str], bool] = bool


class Mention(NamedTuple):
    """An identifier and its context words. ``kind`` is None for an unclassified candidate."""

    kind: str | None
    start: int
    end: int
    value: str
    before: list[str]
    after: list[str]


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _has_valid_octets(address: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in address.split("."))


def _is_card_number(number: str) -> bool:
    digits = _extract_digits(number)
    luhn_doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(luhn_doubled)) % 10 == 0


_LOCAL_PART = "[A-Za-z0-9._%+-]"

# The lookbehinds are only an optimisation: a match that fails at the start of a character run also fails inside it.
PII_FORMATS = (
    PiiFormat(
        "email",
        regex.compile(
            rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
        ),
    ),
    PiiFormat(
        "ip", regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _has_valid_octets
    ),
    PiiFormat("card", regex.compile(r"[0-9](?:[ -]?[0-9]++)+"), _is_card_number),
    PiiFormat(
        "phone",
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda number: 9 <= len(_extract_digits(number)) <= 15,
    ),
)

# Candidates are groups of digits, or words joined by punctuation or a spelled-out "[at]" or "(dot)".
_IDENTIFIER_SEPARATOR = (
    r"[-+./@]|(?<=[0-9a-f])::?(?=[0-9a-f]{1,4}\b)| ?[\[(](?i:at|dot)[\])] ?"
)
_DIGIT_GROUPS = r"(?:\+|\((?=\d++\)))?\d++(?:(?:[-./ ]| ?\(|\) ?)\d++(?![\w@]|:\w))++"
_CANDIDATE = regex.compile(
    rf"{_DIGIT_GROUPS}|@?\w++(?:(?:{_IDENTIFIER_SEPARATOR})\w++)*+"
)
_IDENTIFIER_HINT = regex.compile(r"[\d@_]|[\[(](?i:at)[\])]")
_WORDS_AFTER, _WORDS_BEFORE = (
    regex.compile(f"[{WORD_CHARACTERS}]+", flags) for flags in (0, regex.REVERSE)
)

# A name is two or more capitalised words, optionally separated by initials or surname particles.
_CAPITALISED = r"(?:\p{Lu}['’])?\p{Lu}[\p{Ll}\p{M}]++(?:-?\p{Lu}[\p{Ll}\p{M}]++)*+\b"
_NAME_SEPARATOR = (
    r" (?:(?:\p{Lu}\.|al|bin|da|de|del|der|di|do|dos|du|la|le|van|von) ){0,2}+"
)
_NAME = regex.compile(
    rf"\b{_CAPITALISED}(?:{_NAME_SEPARATOR}{_CAPITALISED})++|\b{_CAPITALISED}(*SKIP)(*FAIL)"
)
_SENTENCE_START = regex.compile(r"(?<=(?:^|[.!?\n])\W{0,8})")


def find_mentions(text: str, with_names: bool = False) -> list[Mention]:
    """Return all ``PII_FORMATS`` matches, followed by the candidates that do not overlap them."""
    pii_mentions, candidates = [], (
        list(_find_name_candidates(text)) if with_names else []
    )
    for line_span in _lines_with_identifiers(text):
        for kind, pattern, is_valid in PII_FORMATS:
            pii_mentions += [
                _build_mention(kind, match)
                for match in pattern.finditer(text, *line_span)
                if is_valid(match[0])
            ]
        matches = (
            match
            for match in _CANDIDATE.finditer(text, *line_span)
            if len(match[0]) >= _MIN_CANDIDATE_LENGTH
        )
        candidates += [
            match
            for match in matches
            if not match[0].isalpha() and _IDENTIFIER_HINT.search(match[0])
        ]
    pii_mask = bytearray(len(text))
    for mention in pii_mentions:
        pii_mask[mention.start : mention.end] = b"\1" * len(mention.value)
    return pii_mentions + [
        _build_mention(None, match)
        for match in candidates
        if pii_mask.find(1, *match.span()) < 0
    ]


def _find_name_candidates(text: str) -> Iterator[regex.Match]:
    """A sentence's first word has its capital either way, so "Dear Ada Byron" is offered with and without it."""
    for match in _NAME.finditer(text):
        yield match
        if _SENTENCE_START.match(text, match.start()):
            yield from _NAME.finditer(text, text.index(" ", match.start()), match.end())


def _lines_with_identifiers(text: str) -> Iterator[tuple[int, int]]:
    """Yield the (start, end) offsets of lines that may contain an identifier.

    Identifiers never span lines and always contain an ``_IDENTIFIER_HINT``, so lines of plain prose can be skipped.
    """
    end = 0
    while hint := _IDENTIFIER_HINT.search(text, end):
        end = text.find("\n", hint.end()) % (len(text) + 1)
        yield text.rfind("\n", 0, hint.start()) + 1, end


def _build_mention(kind: str | None, match: regex.Match) -> Mention:
    before = islice(
        _WORDS_BEFORE.finditer(match.string, 0, match.start()), LONGEST_PHRASE
    )
    after = islice(_WORDS_AFTER.finditer(match.string, match.end()), LONGEST_PHRASE)
    return Mention(
        kind,
        *match.span(),
        match[0],
        [word[0] for word in before][::-1],
        [word[0] for word in after],
    )
