"""Texts of an Arrow batch as one array of bytes, cut into pieces that are handled at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once, unless a single text has more.
PART_BYTES = 4 << 20


def parts(batches, column: str, size: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batches`` with about ``size`` bytes in the given column, of text or of lists of 32-bit numbers."""
    for batch in batches:
        held = batch.column(column)
        sizes = 4 * pc.list_value_length(held).cast(pa.int64()).fill_null(0).to_numpy() if pa.types.is_list(held.type) \
            else pc.binary_length(held).fill_null(0).to_numpy()
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // size)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(start, end - start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column without nulls, and where each value begins (with the end last)."""
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.empty(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets.astype(np.int64) - offsets[0]


def slabs(safe: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """(start, end) of stretches of about ``size`` bytes that each end at a ``safe`` byte or the end."""
    places, at = np.flatnonzero(safe), 0
    while at < len(safe):
        following = np.searchsorted(places, at + size)
        end = int(places[following]) if following < len(places) else len(safe)
        yield at, end
        at = end


def slices(data: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between neighbouring ``edges``, as a binary column without a copy."""
    offsets = pa.py_buffer(np.ascontiguousarray(edges, dtype=np.int32))
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, offsets, pa.py_buffer(np.ascontiguousarray(data))])
