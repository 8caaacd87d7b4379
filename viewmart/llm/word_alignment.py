"""Approximate matching of word sequences by edit distance (Sellers, "Pattern Recognition", 1980)."""

from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np


class Alignment(NamedTuple):
    """A template match on ``words[first:end]``, with its edit distance and mismatched (expected, actual) spans."""

    first: int
    end: int
    edits: int
    differences: list[tuple[str, str]]


def find_alignments(
    template: Sequence[str], words: Sequence[str], max_edits: int
) -> Iterator[Alignment]:
    """Yield alignments whose edit distance is at most ``max_edits`` and a local minimum over end positions.

    Ties between adjacent end positions go to the later one.
    """
    word_ids = {word: word_id for word_id, word in enumerate(template)}
    encoded = np.array([word_ids.get(word, -1) for word in words])
    positions = np.arange(len(words) + 1)
    costs = np.zeros(
        (len(template) + 1, len(words) + 1), np.min_scalar_type(len(template) + 1)
    )
    for row, word in enumerate(template, 1):
        costs[row, 0] = row
        np.minimum(
            costs[row - 1, :-1] + (encoded != word_ids[word]),
            costs[row - 1, 1:] + 1,
            out=costs[row, 1:],
        )
        costs[row] = np.minimum.accumulate(costs[row] - positions) + positions
    distances = np.append(costs[-1], len(template) + 1)
    is_local_min = (distances[1:-1] <= np.minimum(distances[:-2], max_edits)) & (
        distances[1:-1] < distances[2:]
    )
    for end in (np.flatnonzero(is_local_min) + 1).tolist():
        pairs = list(_backtrack_alignment(costs, template, words, end))[::-1]
        mismatches = (
            zip(*span)
            for is_match, span in groupby(pairs, lambda pair: pair[0] == pair[1])
            if not is_match
        )
        differences = [
            tuple(" ".join(filter(None, side)) for side in mismatch)
            for mismatch in mismatches
        ]
        yield Alignment(
            end - sum(word is not None for _, word in pairs),
            end,
            int(distances[end]),
            differences,
        )


def _backtrack_alignment(
    costs: np.ndarray, template: Sequence[str], words: Sequence[str], col: int
) -> Iterator[tuple[str | None, str | None]]:
    """Yield (expected, actual) word pairs in reverse order, breaking ties to keep insertions contiguous."""
    row, in_insertion = len(template), False
    while row:
        cost = costs.item(row, col)
        can_insert = col and cost == costs.item(row, col - 1) + 1
        can_align = col and cost == costs.item(row - 1, col - 1) + (
            template[row - 1] != words[col - 1]
        )
        if in_insertion := can_insert and (in_insertion or not can_align):
            col -= 1
            yield None, words[col]
        elif can_align:
            row, col = row - 1, col - 1
            yield template[row], words[col]
        else:
            row -= 1
            yield template[row], None
