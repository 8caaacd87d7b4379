"""Derive the trigrams a text must contain to match a regular expression (Cox, "Regular Expression Matching with a
Trigram Index", 2012).

Unsupported constructs are treated as matching anything, so a query may give false positives but no false negatives.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from re import _parser as syntax

_MAX_LITERALS = 16


@dataclass(frozen=True)
class TrigramQuery:
    """An AND or OR of lowercase trigrams and subqueries. An empty AND matches any text."""

    needs_all: bool = True
    terms: tuple[TrigramQuery | str, ...] = ()

    def __bool__(self) -> bool:
        return bool(self.terms)

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )

    def render(self, render_trigram: Callable[[str], str]) -> str:
        """Render the query as an expression using ``&`` and ``|``, formatting each trigram with ``render_trigram``."""
        terms = (
            (
                render_trigram(term)
                if isinstance(term, str)
                else term.render(render_trigram)
            )
            for term in self.terms
        )
        return f"({(' & ' if self.needs_all else ' | ').join(terms)})"


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build the query that the lowercased text around any match must satisfy. It is falsy if no trigram is required."""
    with warnings.catch_warnings():
        # Python warns about character class set operations, which Java supports but Python does not.
        warnings.simplefilter("error", FutureWarning)
        try:
            return _build_sequence_query(syntax.parse(pattern))
        except (re.error, FutureWarning):
            return TrigramQuery()


def _all_of(terms: Iterable[TrigramQuery | str]) -> TrigramQuery:
    return TrigramQuery(True, tuple(dict.fromkeys(term for term in terms if term)))


def _any_of(terms: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = tuple(dict.fromkeys(terms))
    return TrigramQuery(False, terms) if all(terms) else TrigramQuery()


def _build_literals_query(literals: set[str]) -> TrigramQuery:
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2))
        for text in sorted(literals)
    )


def _build_sequence_query(items: Iterable[tuple]) -> TrigramQuery:
    """Merge adjacent items with small literal sets into runs, then AND the queries of the runs and remaining items."""
    subqueries, run = [], {""}
    for item in items:
        literals = _expand_item_literals(item)
        if extended_run := _concat_literals(run, literals):
            run = extended_run
            continue
        subqueries.append(_build_literals_query(run))
        if literals is None:
            subqueries.append(_build_item_query(item))
        run = literals or {""}
    return _all_of([*subqueries, _build_literals_query(run)])


def _build_item_query(item: tuple) -> TrigramQuery:
    match item:
        case syntax.SUBPATTERN, (*_, body):
            return _build_sequence_query(body)
        case syntax.BRANCH, (_, branches):
            return _any_of(map(_build_sequence_query, branches))
        case (syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT), (
            min_count,
            _,
            body,
        ):
            return _build_sequence_query(list(body) * min(min_count, 3))
    return TrigramQuery()


def _expand_item_literals(item: tuple) -> set[str] | None:
    """Return every string an item can match, lowercased, or None unless they form a small set of ASCII strings."""
    match item:
        case syntax.LITERAL, code:
            return {chr(code).lower()} if chr(code).isascii() else None
        case syntax.RANGE, (first, last) if last - first < _MAX_LITERALS:
            return _union_literals(
                _expand_item_literals((syntax.LITERAL, code))
                for code in range(first, last + 1)
            )
        case syntax.IN, members:
            if (syntax.LITERAL, ord("[")) in members:
                raise re.error("Java may read this as a nested character class")
            return _union_literals(map(_expand_item_literals, members))
        case (syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT), _:
            return {""}
        case syntax.SUBPATTERN, (*_, body):
            return _expand_sequence_literals(body)
        case syntax.BRANCH, (_, branches):
            return _union_literals(map(_expand_sequence_literals, branches))
        case (syntax.MAX_REPEAT | syntax.MIN_REPEAT), (min_count, max_count, body) if (
            max_count <= _MAX_LITERALS
        ):
            return _union_literals(
                _expand_sequence_literals(list(body) * n)
                for n in range(min_count, max_count + 1)
            )
    return None


def _expand_sequence_literals(items: Iterable[tuple]) -> set[str] | None:
    literals = {""}
    for item in items:
        literals = _concat_literals(literals, _expand_item_literals(item))
    return literals


def _concat_literals(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    return (
        _union_literals({prefix + suffix for suffix in suffixes} for prefix in prefixes)
        if prefixes and suffixes
        else None
    )


def _union_literals(alternatives: Iterable[set[str] | None]) -> set[str] | None:
    alternatives = list(alternatives)
    literals = None if None in alternatives else set().union(*alternatives)
    return literals if literals and len(literals) <= _MAX_LITERALS else None
