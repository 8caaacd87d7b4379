"""Online detection of periodic runs using catchers on dyadic blocks (Kosolobov, "Online Square Detection", 2014).

Each completed, aligned block of 1, 2, 4, ... words becomes a catcher. A catcher stays active for a time proportional
to its size and compares its block with the text's suffix after every appended word. A match opens a repeat whose
period is the distance between the two. Once the repeat spans two periods, each word that matches the word one period
earlier completes a new square, which is merged into the repeat. The first mismatch closes the repeat.

Every run contains an aligned block of the size assigned to its period, so no run is missed. Each word is checked
against at most two catchers per size, giving O(n log n) comparisons. Comparisons use rolling hashes, and matches are
verified against the actual words. Appending words individually or in batches gives the same result.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Any odd base works. This one is 2**64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 2**64)


class Run(NamedTuple):
    """A span ``[start, end)`` that repeats every ``period`` words."""

    start: int
    period: int
    end: int

    @property
    def length(self) -> int:
        return self.end - self.start


class RunDetector:
    """Detect runs in a stream of up to ``capacity`` integer-encoded words, reporting each as soon as it ends.

    A run is maximal for its smallest period and spans at least ``min_length`` words and ``min_repeats``
    periods. If the period has a known upper bound, pass it as ``max_period`` to skip the larger catchers.
    """

    def __init__(
        self,
        capacity: int,
        min_repeats: int = 2,
        min_length: int = 2,
        max_period: int | None = None,
    ):
        self._min_repeats = min_repeats
        self._min_length = min_length
        self._levels = list(
            self._periods_by_block(
                capacity // min_repeats if max_period is None else max_period
            )
        )
        self._words = np.zeros(capacity, np.int64)
        self._sums = np.zeros(capacity + 1, np.uint64)
        self._powers = np.full(capacity + 1, _HASH_BASE, np.uint64).cumprod()
        self._inverse_powers = np.full(
            capacity + 1, _INVERSE_HASH_BASE, np.uint64
        ).cumprod()
        self._size = 0
        self._open: list[Run] = []

    @property
    def open_runs(self) -> list[Run]:
        """The runs that extend to the last word and may still grow."""
        return list(filter(self._is_long_enough, self._open))

    def append(self, words: np.ndarray) -> list[Run]:
        """Append words and return the runs they close."""
        old_size = self._size
        new_size = self._size + len(words)
        self._words[old_size:new_size], self._size = words, new_size
        terms = (
            self._words[old_size:new_size].view(np.uint64)
            * self._powers[old_size:new_size]
        )
        self._sums[old_size + 1 : new_size + 1] = terms.cumsum() + self._sums[old_size]

        repeats = [self._advanced(repeat) for repeat in self._open]
        for block_size, periods in self._levels:
            repeats += self._new_repeats(
                block_size, *self._catches(block_size, periods, old_size), repeats
            )
        self._open = [repeat for repeat in repeats if repeat.end == new_size]
        return [
            repeat
            for repeat in repeats
            if repeat.end < new_size and self._is_long_enough(repeat)
        ]

    def _is_long_enough(self, repeat: Run) -> bool:
        return repeat.length >= max(self._min_length, self._min_repeats * repeat.period)

    def _periods_by_block(self, max_period: int) -> Iterator[tuple[int, range]]:
        """Assign each period to the largest block size guaranteed to fit, aligned, before a run's last period."""

        def shortest_period(block_size: int) -> int:
            if self._min_length * (self._min_repeats - 1) >= self._min_repeats * (
                2 * block_size - 1
            ):
                return 1
            return -(-(2 * block_size - 1) // (self._min_repeats - 1))

        block_size = 1
        while shortest_period(block_size) <= max_period:
            if periods := range(
                shortest_period(block_size), shortest_period(2 * block_size)
            ):
                yield block_size, periods
            block_size *= 2

    def _fingerprints(self, block_size: int, ends: range) -> np.ndarray:
        """Return the rolling hash of the ``block_size`` words preceding each end offset."""
        upper = slice(ends.start, ends.stop, ends.step)
        lower = slice(ends.start - block_size, ends.stop - block_size, ends.step)
        return (self._sums[upper] - self._sums[lower]) * self._inverse_powers[upper]

    def _catches(
        self, block_size: int, periods: range, old_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted end offsets of new suffixes whose hash matches an active catcher, and their distances to it."""
        matches = [np.empty((2, 0), np.int64)]
        for delay in periods[::block_size]:
            suffix_ends = range(max(old_size + 1, block_size + delay), self._size + 1)
            if not suffix_ends:
                continue
            catchers = (
                np.arange(suffix_ends.start - delay, suffix_ends.stop - delay)
                // block_size
            )
            block_hashes = self._fingerprints(
                block_size,
                range(
                    catchers[0] * block_size, catchers[-1] * block_size + 1, block_size
                ),
            )
            hits = np.flatnonzero(
                self._fingerprints(block_size, suffix_ends)
                == block_hashes[catchers - catchers[0]]
            )
            ends = hits + suffix_ends.start
            distances = ends - catchers[hits] * block_size
            matches.append(np.stack([ends, distances])[:, distances < periods.stop])
        ends, distances = np.hstack(matches)
        order = np.argsort(ends, kind="stable")
        return ends[order], distances[order]

    def _new_repeats(
        self,
        block_size: int,
        ends: np.ndarray,
        periods: np.ndarray,
        known_repeats: list[Run],
    ) -> list[Run]:
        """Verify the hash matches and return the new repeats they open.

        A match inside a known repeat, at a multiple of its period, is one of that repeat's squares. A span's
        smallest period is always detected first, so no repeat is opened with a larger one.
        """
        if not len(ends):
            return []
        starts = ends - periods - block_size
        is_new = np.ones(len(ends), bool)
        new_repeats = []

        def mark_covered_matches(repeat: Run) -> None:
            span = slice(
                *np.searchsorted(ends, (repeat.start, repeat.end), side="right")
            )
            is_new[span] &= (starts[span] < repeat.start) | (
                periods[span] % repeat.period != 0
            )

        for repeat in known_repeats:
            if repeat.length > block_size:
                mark_covered_matches(repeat)
        for match_idx in np.flatnonzero(is_new).tolist():
            if is_new[match_idx]:
                end = int(ends[match_idx])
                period = int(periods[match_idx])
                match_length = _common_prefix_length(
                    self._words[: end - period][::-1], self._words[period:end][::-1]
                )
                if match_length >= block_size:
                    new_repeats.append(
                        self._advanced(Run(end - period - match_length, period, end))
                    )
                    mark_covered_matches(new_repeats[-1])
        return new_repeats

    def _advanced(self, repeat: Run) -> Run:
        """Return the repeat extended over the appended words that continue its period."""
        later = self._words[repeat.end : self._size]
        earlier = self._words[repeat.end - repeat.period : self._size - repeat.period]
        return repeat._replace(end=repeat.end + _common_prefix_length(earlier, later))


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the common prefix length of two equal-length arrays, in time proportional to the result."""
    offset, step = 0, 32
    while offset < len(left):
        mismatches = left[offset : offset + step] != right[offset : offset + step]
        if mismatches[first := int(mismatches.argmax())]:
            return offset + first
        offset, step = offset + step, 2 * step
    return len(left)
