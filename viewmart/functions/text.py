"""Helpers for cleaning and parsing free text."""

from collections.abc import Iterable
from itertools import product

from viewmart.functions.expressions import literal, is_in

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(text: str) -> str:
    """Trim leading and trailing Unicode whitespace. Null becomes an empty string."""
    return f"btrim(coalesce({text}, ''), {literal(WHITE_SPACE)})"


def parse_unsigned_int(text: str) -> str:
    """Parse a string of ASCII digits as an INT, returning null for any other input or on overflow."""
    return rf"if({text} RLIKE r'\A[0-9]+\z', try_cast({text} AS INT), NULL)"


def is_in_ignore_case(text: str, words: Iterable[str]) -> str:
    """Build a case-insensitive IN predicate.

    Enumerates every case variant to avoid case-folding each row, so it is only suitable for a few short words.
    """
    case_variants = (
        "".join(letters)
        for word in words
        for letters in product(*zip(word.lower(), word.upper()))
    )
    return is_in(text, case_variants)


def normalize_nfc(text: str) -> str:
    """Normalize text to Unicode NFC. Spark has no built-in for this, so call its bundled ICU library."""
    return f"reflect('com.ibm.icu.text.Normalizer', 'compose', {text}, false)"


def normalize_text(text: str) -> str:
    """Trim, lowercase and NFC-normalize text."""
    return normalize_nfc(f"lower({trim_whitespace(text)})")
