"""The configuration linear program for bin packing (Gilmore and Gomory, 1961), using exact item lengths.

A configuration is a multiset of lengths that fits in one sequence. The LP chooses how often to use each one to
cover all items with the fewest sequences. Each length has a dual weight, updated multiplicatively: up when the length
is under-covered and down when it is over-covered. Column generation finds new configurations by solving knapsack
problems over those weights. Runtime depends on the capacity, not on the number of items.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

_PRICING_ROUNDS = 16
_UPDATES_PER_PRICING = 120
_LENGTHS_PER_KNAPSACK = 64
_GAP_TOLERANCE = 2e-4
# The dual weights must change much more slowly than the primal usage that depends on them.
_WEIGHT_STEP, _USAGE_STEP = 0.005, 5.0
_STRONGEST_PULL = 100
_TRIAL_SHARE, _NEGLIGIBLE_SHARE = 1e-2, 3e-3


@dataclass(frozen=True)
class Relaxation:
    """The fractional usage of each configuration, and a lower bound on the number of sequences in any packing."""

    usage: dict[tuple[int, ...], float]
    lower_bound: float


@dataclass(frozen=True)
class _Columns:
    """Configurations as a sparse matrix of ``copies`` by ``column`` and length index (``kind``), with their usage."""

    column: np.ndarray
    kind: np.ndarray
    copies: np.ndarray
    used: np.ndarray

    def __add__(self, other: _Columns) -> _Columns:
        arrays = self.column, self.kind, self.copies, self.used
        return _Columns(
            *map(
                np.append,
                arrays,
                (other.column + len(self.used), other.kind, other.copies, other.used),
            )
        )

    def only(self, mask: np.ndarray) -> _Columns:
        entry_mask = mask[self.column]
        new_ids = np.cumsum(mask) - 1
        return _Columns(
            new_ids[self.column[entry_mask]],
            self.kind[entry_mask],
            self.copies[entry_mask],
            self.used[mask],
        )

    def cover(self, n_sizes: int) -> np.ndarray:
        return np.bincount(self.kind, self.used[self.column] * self.copies, n_sizes)

    def weigh(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.column, weights[self.kind] * self.copies, len(self.used)
        )


def solve_relaxation(demand_by_size: Mapping[int, int], capacity: int) -> Relaxation:
    """Return a near-optimal fractional solution that covers the demand for every length."""
    if not demand_by_size:
        return Relaxation({}, 0.0)
    sizes = np.array(sorted(demand_by_size))
    demand = np.array([demand_by_size[size] for size in sizes], float)
    weights = sizes / capacity
    rng = np.random.default_rng(0)
    best = columns = _single_length_columns(sizes, demand, capacity)
    lower_bound = 0.0
    for _ in range(_PRICING_ROUNDS):
        new_columns = _price_columns(
            np.arange(len(sizes)), sizes, weights, demand, capacity
        )
        lower_bound = max(
            lower_bound, weights @ demand / new_columns.weigh(weights).max()
        )
        if best.used.sum() <= lower_bound * (1 + _GAP_TOLERANCE):
            break
        # A single knapsack keeps selecting the same few high-weight lengths. Price random subsets to include the rest.
        for subset in np.array_split(
            rng.permutation(len(sizes)), len(sizes) // _LENGTHS_PER_KNAPSACK + 1
        ):
            new_columns += _price_columns(
                np.sort(subset), sizes, weights, demand, capacity
            )
        columns, weights = _update_weights(columns + new_columns, weights, demand)
        feasible = columns + _single_length_columns(
            sizes, np.maximum(demand - columns.cover(len(sizes)), 0), capacity
        )
        best = min(best, feasible, key=lambda solution: solution.used.sum())
    return Relaxation(
        _usage_by_configuration(best.only(best.used > 0), sizes), lower_bound
    )


def _single_length_columns(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> _Columns:
    """Cover the demand with configurations that each contain items of a single length."""
    size_ids = np.arange(len(sizes))
    copies = capacity // sizes
    return _Columns(size_ids, size_ids, copies.astype(float), demand / copies)


def _price_columns(
    size_ids: np.ndarray,
    sizes: np.ndarray,
    weights: np.ndarray,
    demand: np.ndarray,
    capacity: int,
) -> _Columns:
    """For each length indexed by ``size_ids``, find the maximum-weight configuration that contains it.

    Configurations use only those lengths and start with a small trial usage.
    """
    best_weight, last_size_id, last_copies = np.zeros(capacity + 1), *np.zeros(
        (2, capacity + 1), np.int64
    )
    for size_id in size_ids[
        np.argsort(-weights[size_ids] / sizes[size_ids], kind="stable")
    ].tolist():
        size = int(sizes[size_id])
        weight = weights[size_id]
        copies = 1
        while size <= capacity and weight > best_weight[size]:
            totals = best_weight[:-size] + weight
            is_better = totals > best_weight[size:]
            for table, value in (
                (best_weight, totals),
                (last_size_id, size_id),
                (last_copies, copies),
            ):
                np.copyto(table[size:], value, where=is_better)
            size = 2 * size
            weight = 2 * weight
            copies = 2 * copies

    active_columns = np.arange(len(size_ids))
    remaining_capacity = capacity - sizes[size_ids]
    entries = [(active_columns, size_ids, np.ones(len(size_ids)))]
    while (has_more := last_copies[remaining_capacity] > 0).any():
        active_columns = active_columns[has_more]
        remaining_capacity = remaining_capacity[has_more]
        entries.append(
            (
                active_columns,
                last_size_id[remaining_capacity],
                last_copies[remaining_capacity],
            )
        )
        remaining_capacity = (
            remaining_capacity
            - sizes[last_size_id[remaining_capacity]] * last_copies[remaining_capacity]
        )
    column, size_id, copies = map(np.concatenate, zip(*entries))
    return _Columns(
        column,
        size_id,
        copies,
        _TRIAL_SHARE / np.bincount(column, copies / demand[size_id]),
    )


def _update_weights(
    columns: _Columns, weights: np.ndarray, demand: np.ndarray
) -> tuple[_Columns, np.ndarray]:
    """Apply multiplicative updates to dual weights and usage, favouring configurations with total weight above 1.

    The usage update also accounts for the current coverage shortfall, which prevents oscillation around the optimum.
    """
    for _ in range(_UPDATES_PER_PRICING):
        demand_ratio = demand / np.clip(
            columns.cover(len(demand)),
            demand / _STRONGEST_PULL,
            demand * _STRONGEST_PULL,
        )
        weights = weights * demand_ratio**_WEIGHT_STEP
        excess_weight = columns.weigh(weights * demand_ratio ** (1 / _USAGE_STEP)) - 1
        columns.used[:] *= np.exp(np.clip(_USAGE_STEP * excess_weight, -1, 1))
    demand_share = columns.used * columns.weigh(1 / demand)
    return columns.only(demand_share > _NEGLIGIBLE_SHARE), weights


def _usage_by_configuration(
    columns: _Columns, sizes: np.ndarray
) -> dict[tuple[int, ...], float]:
    configurations = [[] for _ in columns.used]
    usage = Counter()
    for column, size, copies in zip(
        columns.column.tolist(), sizes[columns.kind].tolist(), columns.copies.tolist()
    ):
        configurations[column] += [size] * int(copies)
    for lengths, column_usage in zip(configurations, columns.used.tolist()):
        usage[tuple(sorted(lengths, reverse=True))] += column_usage
    return usage
