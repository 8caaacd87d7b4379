"""Plan bin-packing patterns from a histogram of chunk lengths by rounding the configuration linear program (LP)."""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np

from viewmart.llm.configuration_lp import solve_relaxation

# Whether each rounding pass accepts only completely full sequences.
_PASSES = (True, True, False, False)
_RETAINED_FRACTIONS = (1, 0.97, 0.9, 0.8, 0.65, 0.4, 0)


@dataclass(frozen=True)
class Pattern:
    """``count`` sequences with the same chunk ``lengths``. ``is_planned`` marks patterns from the LP solution."""

    lengths: tuple[int, ...]
    count: int
    is_planned: bool = False


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return patterns that exactly cover the histogram's chunks, whose lengths must be between 1 and ``capacity``.

    The LP solution is rounded, then the LP is re-solved for the remaining chunks. The last few are packed greedily.
    If it saves a sequence, the last rounded patterns are undone and their chunks repacked with the remainder. One
    candidate undoes them all, so the result never uses more sequences than best-fit decreasing.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    planned = []
    remaining[list(histogram)] = list(histogram.values())
    for only_full in _PASSES:
        demand = {
            length: int(remaining[length])
            for length in np.flatnonzero(remaining).tolist()
        }
        for configuration, count in _round_counts(
            solve_relaxation(demand, capacity).usage
        ):
            min_fill = capacity if only_full else sum(configuration)
            while (
                count
                and sum(
                    lengths := _fill_configuration(remaining, configuration, min_fill)
                )
                >= min_fill
            ):
                planned.append(
                    Pattern(
                        lengths,
                        _allocate_sequences(remaining, lengths, count),
                        is_planned=True,
                    )
                )
                count -= planned[-1].count
    return min(
        _generate_candidate_plans(planned, remaining),
        key=lambda plan: sum(pattern.count for pattern in plan),
    )


def _generate_candidate_plans(
    planned: list[Pattern], remaining: np.ndarray
) -> Iterator[list[Pattern]]:
    for num_retained in sorted(
        {int(fraction * len(planned)) for fraction in _RETAINED_FRACTIONS}, reverse=True
    ):
        unassigned = remaining.copy()
        for pattern in planned[num_retained:]:
            np.add.at(unassigned, list(pattern.lengths), pattern.count)
        yield _best_fit_decreasing(planned[:num_retained], unassigned)
        yield [*planned[:num_retained], *_pack_longest_first(unassigned)]


def _round_counts(
    usage: Mapping[tuple[int, ...], float],
) -> Iterator[tuple[tuple[int, ...], int]]:
    """Round counts cumulatively, longest chunks first, so each remainder carries over to a similar configuration."""
    configurations = sorted(usage, reverse=True)
    totals = np.rint(
        np.cumsum([usage[configuration] for configuration in configurations])
    ).astype(np.int64)
    return zip(configurations, np.diff(totals, prepend=0).tolist())


def _allocate_sequences(
    remaining: np.ndarray, lengths: tuple[int, ...], max_count: int
) -> int:
    """Deduct chunks for up to ``max_count`` sequences from ``remaining`` in place, and return the sequence count."""
    unique_lengths, copies = np.unique(lengths, return_counts=True)
    count = min(max_count, int((remaining[unique_lengths] // copies).min()))
    remaining[unique_lengths] -= count * copies
    return count


def _fill_configuration(
    remaining: np.ndarray, configuration: tuple[int, ...], min_fill: int
) -> tuple[int, ...]:
    """Select the configuration's available chunks, then add fillers until they total ``min_fill`` or none fits."""
    remaining, lengths, filled = remaining.copy(), [], 0
    preferred = (length for length in configuration if remaining[length])
    while filled < min_fill and (
        length := next(preferred, 0)
        or _choose_filler_chunk(remaining, len(remaining) - 1 - filled)
    ):
        lengths.append(length)
        remaining[length] -= 1
        filled += length
    return tuple(lengths)


def _pack_longest_first(remaining: np.ndarray) -> Iterator[Pattern]:
    for length in np.flatnonzero(remaining)[::-1].tolist():
        while remaining[length]:
            lengths = _fill_configuration(remaining, (length,), len(remaining) - 1)
            yield Pattern(
                lengths, _allocate_sequences(remaining, lengths, int(remaining[length]))
            )


def _choose_filler_chunk(remaining: np.ndarray, free_space: int) -> int:
    """Return a filler length: an exact fit, else the longer of the most balanced exact-fit pair, else the best fit.

    This conserves short chunks, which are the only ones that can complete sequences containing long chunks.
    """
    candidates = np.flatnonzero(remaining[: free_space + 1])
    paired = candidates[
        (2 * candidates >= free_space)
        & (remaining[free_space - candidates] > (2 * candidates == free_space))
    ]
    return int(
        paired[0]
        if len(paired) and not remaining[free_space]
        else candidates.max(initial=0)
    )


def _best_fit_decreasing(
    initial: Sequence[Pattern], remaining: np.ndarray
) -> list[Pattern]:
    """Assign each chunk, longest first, to the fullest sequence it fits in, processing equal lengths in bulk."""
    capacity = len(remaining) - 1
    bins = [
        (capacity - sum(pattern.lengths), pattern)
        for pattern in (*initial, Pattern((), int(remaining.sum())))
    ]
    bins.sort(key=_get_remaining_capacity)
    for length in np.flatnonzero(remaining)[::-1].tolist():
        num_chunks = int(remaining[length])
        while num_chunks:
            free_space, pattern = bins.pop(
                bisect_left(bins, length, key=_get_remaining_capacity)
            )
            copies = min(free_space // length, num_chunks)
            count = min(num_chunks // copies, pattern.count)
            num_chunks -= count * copies
            extended = replace(
                pattern, lengths=pattern.lengths + (length,) * copies, count=count
            )
            insort(
                bins,
                (free_space - copies * length, extended),
                key=_get_remaining_capacity,
            )
            if count < pattern.count:
                insort(
                    bins,
                    (free_space, replace(pattern, count=pattern.count - count)),
                    key=_get_remaining_capacity,
                )
    return [pattern for _, pattern in bins if pattern.lengths]


def _get_remaining_capacity(entry: tuple[int, Pattern]) -> int:
    return entry[0]
