"""Count the members shared by item pairs within one tile of ``overlap``. Runs on executors."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

SCHEMA = "item bigint, other bigint, size_sum bigint, shared bigint"

_STEPS_PER_CHUNK = 1 << 15
_MASKED_MEMBERS = 4


class _TileSide:
    """One side of a tile in sparse coordinate (COO) form: the row (member) and local item index of each entry."""

    def __init__(self, item_lists: pa.ChunkedArray):
        item_lists = item_lists.combine_chunks()
        items, sizes = item_lists.flatten().flatten()
        encoded = items.dictionary_encode()
        self.ids, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
        self.item = ranks[encoded.indices.to_numpy()]
        self.sizes = np.empty(len(self.ids), np.int64)
        self.sizes[self.item] = sizes.to_numpy()
        self.lengths = item_lists.value_lengths().to_numpy().astype(np.int64)
        self.row = np.repeat(np.arange(len(item_lists)), self.lengths)

    def masks(self, rows: np.ndarray) -> np.ndarray:
        """Return a bitmask per item indicating which of the given rows contain it."""
        masks = np.zeros(len(self.ids), np.uint8)
        for bit, row in enumerate(rows):
            masks[self.item[self.row == row]] |= 1 << bit
        return masks

    def replacing(
        self, rows: np.ndarray, is_candidate: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (row, item) arrays with the given rows replaced by one trailing synthetic row of candidate items."""
        keep_mask = ~np.isin(self.row, rows)
        candidates = np.flatnonzero(is_candidate)
        return (
            np.r_[self.row[keep_mask], np.full(len(candidates), len(self.lengths))],
            np.r_[self.item[keep_mask], candidates],
        )


def count_tile_overlaps(
    tile: pa.Table, k: int, min_shared: int, bidirectional: bool = False
) -> pa.Table:
    """Return each near item's top ``k`` neighbours for an unsharded tile, or all its partial counts for a shard.

    If ``bidirectional`` is set, also return the results for each far item.
    """
    sides = _TileSide(tile["near_items"]), _TileSide(tile["far_items"])
    results = [np.empty((4, 0), np.int64)]
    for near, far in [sides, sides[::-1]] if bidirectional else [sides]:
        if tile.num_rows and tile["is_whole"][0].as_py():
            chunks = _find_top_neighbours(near, far, k, min_shared)
        else:
            chunks = _count_cooccurrences(near.row, near.item, far.row, far.item)
        results += [
            np.stack([near.ids[a], far.ids[b], near.sizes[a] + far.sizes[b], shared])
            for a, b, shared in chunks
        ]
    return pa.table(
        list(np.hstack(results)), names=["item", "other", "size_sum", "shared"]
    )


def _find_top_neighbours(
    near: _TileSide, far: _TileSide, k: int, min_shared: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the exact top ``k`` neighbours without enumerating the pairs of the few members with the most items.

    Those members are encoded in a bitmask per item. Among far items that overlap only through the masks and
    have equal masks, the smallest are the most similar, so only ``k + 1`` candidates per mask are needed.
    """
    largest_rows = np.argsort(near.lengths * far.lengths)[-_MASKED_MEMBERS:]
    near_masks = near.masks(largest_rows)
    far_masks = far.masks(largest_rows)
    is_near_candidate = np.bitwise_count(near_masks) >= min_shared
    is_far_candidate = np.zeros(len(far.ids), bool)
    mask_order = np.argsort(far_masks, kind="stable")
    is_far_candidate[
        mask_order[
            _top_k_per_run(far_masks[mask_order], 1 / far.sizes[mask_order], k + 1)
        ]
    ] = True
    is_far_candidate &= np.bitwise_count(far_masks) >= min_shared

    for a, b, counts in _count_cooccurrences(
        *near.replacing(largest_rows, is_near_candidate),
        *far.replacing(largest_rows, is_far_candidate)
    ):
        # The synthetic row exists only to generate candidate pairs, so subtract its contribution.
        shared = (
            counts
            - (is_near_candidate[a] & is_far_candidate[b])
            + np.bitwise_count(near_masks[a] & far_masks[b])
        )
        eligible = np.flatnonzero(shared >= min_shared)
        a = a[eligible]
        b = b[eligible]
        shared = shared[eligible]
        similarity = shared / (near.sizes[a] + far.sizes[b] - shared)
        top_indices = _top_k_per_run(
            a, np.where(near.ids[a] == far.ids[b], 0, similarity), k
        )
        yield a[top_indices], b[top_indices], shared[top_indices]


def _count_cooccurrences(
    near_row: np.ndarray,
    near_item: np.ndarray,
    far_row: np.ndarray,
    far_item: np.ndarray,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (near item, far item, shared row count) in chunks of near items. Far entries must be sorted by row."""
    far_bits = int(far_item.max(initial=0)).bit_length()
    row_starts = np.searchsorted(far_row, np.arange(near_row.max(initial=0) + 2))
    order = np.argsort(near_item)
    item, row = near_item[order], near_row[order]
    fan_out = np.diff(row_starts)[row]
    pair_offsets = np.cumsum(fan_out) - fan_out
    # Split on item boundaries so that each item's counts are complete within one chunk.
    chunk_ids = pair_offsets[np.searchsorted(item, item)] // _STEPS_PER_CHUNK
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(item)]
    ):
        chunk_fan_out = fan_out[start:end]
        offsets = row_starts[row[start:end]] - (
            pair_offsets[start:end] - pair_offsets[start]
        )
        paired_items = far_item[
            np.repeat(offsets, chunk_fan_out) + np.arange(chunk_fan_out.sum())
        ]
        pair_keys, counts = np.unique(
            np.repeat(item[start:end] << far_bits, chunk_fan_out) | paired_items,
            return_counts=True,
        )
        yield pair_keys >> far_bits, pair_keys & ((1 << far_bits) - 1), counts


def _top_k_per_run(runs: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` positive scores per run of equal values.

    Ties are broken by lowest index. Modifies ``scores`` in place.
    """
    starts = np.flatnonzero(np.diff(runs, prepend=-1))
    lengths = np.diff(starts, append=len(runs))
    top_indices = []
    for _ in range(k):
        max_indices = np.flatnonzero(
            (scores > 0)
            & (scores == np.repeat(np.maximum.reduceat(scores, starts), lengths))
        )
        top_indices.append(max_indices[np.diff(runs[max_indices], prepend=-1) != 0])
        scores[top_indices[-1]] = 0
    return np.concatenate(top_indices)
