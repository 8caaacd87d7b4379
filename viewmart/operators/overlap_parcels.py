"""Pack the small tile rows of ``overlap`` into compressed shuffle payloads, and unpack them. Runs on executors."""

import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

SCHEMA = "block int, band int, shard int, near_lengths binary, near_slots binary, far_lengths binary, far_slots binary"

_ADDRESS = ("block", "band", "shard")
_SIDES = ("near", "far")
_BYTES_HELD = 64 << 20


def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer the input batches and emit one compressed payload per tile shard on each flush."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BYTES_HELD:
            yield _pack_rows(pa.Table.from_batches(buffer))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _pack_rows(pa.Table.from_batches(buffer))


def unpack_shard(payloads: pa.Table) -> pa.Table:
    """Decode one shard's payloads into member rows, using its lookup arrays to resolve each slot to (item, size)."""
    columns = {}
    for side in _SIDES:
        offsets = np.r_[0, np.cumsum(_decompress_ints(payloads[f"{side}_lengths"]))]
        items = (
            payloads[f"{side}_catalogue"]
            .drop_null()[0]
            .values.take(_decompress_ints(payloads[f"{side}_slots"]))
        )
        columns[f"{side}_items"] = pa.LargeListArray.from_arrays(offsets, items)
    return pa.table(
        {
            **columns,
            "is_whole": pa.repeat(payloads["is_whole"][0], len(columns["near_items"])),
        }
    )


def _pack_rows(rows: pa.Table) -> pa.RecordBatch:
    key_arrays = [rows[name].to_numpy() for name in _ADDRESS]
    shard_ids = np.ravel_multi_index(
        key_arrays, [values.max(initial=0) + 1 for values in key_arrays]
    )
    order = np.argsort(shard_ids)
    starts = np.flatnonzero(np.diff(shard_ids[order], prepend=-1))
    spans = list(pairwise([*starts, len(order)]))
    columns = {
        name: values[order[starts]] for name, values in zip(_ADDRESS, key_arrays)
    }
    for side in _SIDES:
        slot_lists = rows[f"{side}_items"].combine_chunks().take(order)
        offsets, slots = slot_lists.offsets.to_numpy(), slot_lists.values.to_numpy()
        lengths = np.diff(offsets)
        columns[f"{side}_lengths"] = [
            _compress_ints(lengths[start:end]) for start, end in spans
        ]
        columns[f"{side}_slots"] = [
            _compress_ints(slots[offsets[start] : offsets[end]]) for start, end in spans
        ]
    return pa.record_batch(columns)


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress int32 values one byte plane at a time, since the high bytes of small integers are nearly constant."""
    compressor = zlib.compressobj(strategy=zlib.Z_RLE)
    byte_planes = values.astype("<i4", copy=False).view(np.uint8).reshape(-1, 4).T
    return (
        b"".join(
            compressor.compress(plane.tobytes()) + compressor.flush(zlib.Z_BLOCK)
            for plane in byte_planes
        )
        + compressor.flush()
    )


def _decompress_ints(column: pa.ChunkedArray) -> np.ndarray:
    byte_planes = [
        np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1)
        for data in column.drop_null().to_pylist()
    ]
    return (
        np.column_stack(np.hstack([np.empty((4, 0), np.uint8), *byte_planes]))
        .ravel()
        .view("<i4")
    )
