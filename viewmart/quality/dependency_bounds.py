"""Count and list violations of candidate functional dependencies within one chunk of rows. Runs on the executors.

A column set is a bitmask, and its ``lead`` is its lowest set bit. The empty set has lead 0.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_VIOLATIONS = {
    "determinant": pa.int64(),
    "dependent": pa.int64(),
    "violations": pa.int64(),
}
_COUNTS = pa.list_(
    pa.struct({**_VIOLATIONS, "is_settled": pa.bool_(), "is_unlisted": pa.bool_()})
)
WIDEST_SCHEMA = pa.schema(_VIOLATIONS)


def build_chunk_schema(line_id: pa.DataType) -> pa.Schema:
    """Build the output schema of ``count_chunk`` for the given ``line_id`` type."""
    violating_ids_type = pa.list_(
        pa.struct(
            {
                "determinant": pa.int64(),
                "dependent": pa.int64(),
                "line_ids": pa.list_(line_id),
            }
        )
    )
    return pa.schema(
        {
            "lead": pa.int32(),
            "cut_codes": pa.list_(pa.int64()),
            "counts": _COUNTS,
            "outvoted": violating_ids_type,
        }
    )


def count_widest(chunk: pa.Table) -> pa.RecordBatch:
    """Count the violations of the widest determinant per lead and dependent. The rows need not be sorted.

    The widest determinant consists of the lead and all later columns except the dependent.
    """
    codes = _dictionary_encode(chunk.columns)
    records = []
    for dependent, values in enumerate(codes):
        determinant = 0
        row_indices = np.arange(len(values))
        group_ids = np.zeros(len(values), np.int64)
        for column in reversed(range(len(codes))):
            if column == dependent:
                continue
            determinant |= 1 << column
            _, group_ids, sizes = np.unique(
                group_ids * len(values) + codes[column][row_indices],
                return_inverse=True,
                return_counts=True,
            )
            non_singleton = sizes[group_ids] > 1
            row_indices = row_indices[non_singleton]
            group_ids = group_ids[non_singleton]
            subgroup_keys, value_counts = np.unique(
                group_ids * len(values) + values[row_indices], return_counts=True
            )
            violations = len(row_indices) - _count_modal_rows(
                subgroup_keys // len(values), value_counts
            )
            records.append(
                {
                    "determinant": determinant,
                    "dependent": dependent,
                    "violations": violations,
                }
            )
    return pa.RecordBatch.from_pylist(records, WIDEST_SCHEMA)


def count_chunk(chunk: pa.Table, total: int, allowed: int) -> pa.RecordBatch:
    """Count the violations of each lead's determinants. Rows must be sorted by their first columns, lead and code.

    Rows with a lead's first or last code may continue in other chunks. Counts for all other codes are exact
    (``is_settled``). Their violating rows are listed in ``outvoted`` for the candidates most likely to be minimal,
    given ``allowed`` violations in ``total`` rows. Any other nonzero exact counts are flagged ``is_unlisted``.
    """
    records = []
    for lead in pc.unique(chunk["lead"]).to_pylist():
        _, lead_hashes, line_ids, *columns = chunk.filter(
            pc.equal(chunk["lead"], lead)
        ).columns
        codes, boundary_hashes = _dictionary_encode(columns), np.unique(
            lead_hashes.to_numpy()[[0, -1]]
        )
        is_boundary, group_ids = (
            np.isin(lead_hashes.to_numpy(), boundary_hashes),
            codes[lead.bit_length() - 1],
        )
        boundary_counts, interior_counts = (
            list(
                _refine_groups(
                    codes, lead, np.flatnonzero(row_mask), group_ids[row_mask]
                )
            )
            for row_mask in (is_boundary, ~is_boundary)
        )
        likely_minimal = _select_likely_minimal(
            interior_counts, np.count_nonzero(~is_boundary), total, allowed
        )
        violating_ids = _find_violating_ids(
            line_ids, codes, np.flatnonzero(~is_boundary), likely_minimal
        )
        counts = [(*count, False, False) for count in boundary_counts]
        counts += [
            (
                mask,
                dependent,
                count,
                True,
                count > 0 and (mask, dependent) not in violating_ids,
            )
            for mask, dependent, count in interior_counts
        ]
        violation_entries = [
            (*candidate, ids) for candidate, ids in violating_ids.items()
        ]
        records.append(
            {
                "lead": lead,
                "cut_codes": boundary_hashes,
                "counts": counts,
                "outvoted": violation_entries,
            }
        )
        if lead == 1:
            non_modal_counts = (
                len(values) - np.bincount(values).max() for values in codes
            )
            empty_determinant_counts = [
                (0, dependent, count, False, False)
                for dependent, count in enumerate(non_modal_counts)
            ]
            records.append(
                {
                    "lead": 0,
                    "cut_codes": [0],
                    "counts": empty_determinant_counts,
                    "outvoted": [],
                }
            )
    return pa.RecordBatch.from_pylist(
        records, build_chunk_schema(chunk["line_id"].type)
    )


def list_violating_rows(
    chunk: pa.Table, candidates: Sequence[tuple[int, int]]
) -> pa.Table:
    """List, per candidate, the ``line_id`` (first column) of each row whose value differs from its group's mode."""
    line_ids, *columns = chunk.columns
    violating_ids = _find_violating_ids(
        line_ids, _dictionary_encode(columns), np.arange(len(chunk)), candidates
    )
    determinants, dependents = np.repeat(
        np.array(list(violating_ids), np.int64),
        list(map(len, violating_ids.values())),
        axis=0,
    ).T
    return pa.table(
        {
            "determinant": determinants,
            "dependent": dependents,
            "line_id": pa.concat_arrays(violating_ids.values()),
        }
    )


def _select_likely_minimal(
    counts: Sequence[tuple], size: int, total: int, allowed: int
) -> list[tuple[int, int]]:
    """Select the violated candidates closest to minimal in ``size`` rows, capped at ``size`` violations in total.

    A minimal dependency is within these rows' prorated share of the allowed violations, while its subsets exceed it.
    """
    violations = {(mask, dependent): count for mask, dependent, count in counts}
    threshold = allowed * size / total

    def distance_from_minimal(candidate: tuple[int, int]) -> float:
        mask, dependent = candidate
        subsets = (
            (mask ^ 1 << column, dependent)
            for column in range(mask.bit_length())
            if mask >> column & 1
        )
        min_subset_violations = min(violations.get(subset, size) for subset in subsets)
        return max(
            (violations[candidate] + 1) / (threshold + 1),
            (threshold + 1) / (min_subset_violations + 1),
        )

    ranked = sorted(
        (candidate for candidate, count in violations.items() if 0 < count <= allowed),
        key=distance_from_minimal,
    )
    return [
        candidate
        for candidate, running_total in zip(
            ranked, accumulate(map(violations.get, ranked))
        )
        if running_total <= size
    ]


def _find_violating_ids(
    line_ids: pa.ChunkedArray,
    codes: list[np.ndarray],
    lines: np.ndarray,
    candidates: Sequence[tuple[int, int]],
) -> dict[tuple[int, int], pa.Array]:
    """Return, per candidate, the ids of the given rows that differ from their group's mode. Lowest id breaks ties."""
    line_ids = line_ids.combine_chunks()
    lines = lines[pc.sort_indices(line_ids.take(lines)).to_numpy()]
    violating_rows = _iter_violating_rows(
        codes, candidates, 0, lines, np.zeros_like(lines)
    )
    return {
        candidate: line_ids.take(row_indices)
        for candidate, row_indices in violating_rows
    }


def _iter_violating_rows(
    codes: list[np.ndarray],
    candidates: Sequence[tuple[int, int]],
    prefix: int,
    lines: np.ndarray,
    group_ids: np.ndarray,
) -> Iterator[tuple]:
    """Yield each candidate with its violating row indices, given the group ids for the determinants' common prefix."""
    size = len(codes[0])
    by_next_column = defaultdict(list)
    for determinant, dependent in candidates:
        if suffix := determinant ^ prefix:
            by_next_column[(suffix & -suffix).bit_length() - 1].append(
                (determinant, dependent)
            )
            continue
        subgroup_keys, first_indices, subgroup_ids, value_counts = np.unique_all(
            group_ids * size + codes[dependent][lines]
        )
        sort_order = np.lexsort((first_indices, -value_counts, subgroup_keys // size))
        modal_subgroups = sort_order[
            np.diff(subgroup_keys[sort_order] // size, prepend=-1) > 0
        ]
        yield (determinant, dependent), lines[~np.isin(subgroup_ids, modal_subgroups)]
    for column, extensions in by_next_column.items():
        _, subgroup_ids, sizes = np.unique(
            group_ids * size + codes[column][lines],
            return_inverse=True,
            return_counts=True,
        )
        non_singleton = sizes[subgroup_ids] > 1
        yield from _iter_violating_rows(
            codes,
            extensions,
            prefix | 1 << column,
            lines[non_singleton],
            subgroup_ids[non_singleton],
        )


def _dictionary_encode(columns: Sequence[pa.ChunkedArray]) -> list[np.ndarray]:
    encoded = (
        column.combine_chunks().dictionary_encode("encode") for column in columns
    )
    return [column.indices.to_numpy().astype(np.int64) for column in encoded]


def _refine_groups(
    codes: list[np.ndarray], determinant: int, lines: np.ndarray, group_ids: np.ndarray
) -> Iterator[tuple]:
    """Yield violation counts for a determinant and its extensions by later columns.

    Singleton groups cannot violate a dependency, so they are dropped before recursing.
    """
    for column, values in enumerate(codes):
        if determinant >> column & 1:
            continue
        subgroup_keys, subgroup_ids, sizes = np.unique(
            group_ids * len(values) + values[lines],
            return_inverse=True,
            return_counts=True,
        )
        yield determinant, column, len(lines) - _count_modal_rows(
            subgroup_keys // len(values), sizes
        )
        if (
            1 << column > determinant
            and (non_singleton := sizes[subgroup_ids] > 1).any()
        ):
            yield from _refine_groups(
                codes,
                determinant | 1 << column,
                lines[non_singleton],
                subgroup_ids[non_singleton],
            )


def _count_modal_rows(group_ids: np.ndarray, votes: np.ndarray) -> int:
    """Count the rows that match their group's mode, given per-value counts (``votes``) sorted by group id."""
    return int(
        np.maximum.reduceat(votes, np.flatnonzero(np.diff(group_ids, prepend=-1))).sum()
    )
