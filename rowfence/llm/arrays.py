"""Helpers for vectorized processing of Arrow columns as flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def flatten_binary(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary column and the offsets delimiting each value."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if len(values) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of `items` between consecutive offsets."""
    items = np.ascontiguousarray(items)
    byte_offsets = np.asarray(offsets, np.int64) * items.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(items.view(np.uint8))]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets delimiting each run of equal values."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def find_item_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the item containing each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def iter_bounded_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total length at most `limit`; oversized items get their own."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(int(find_item_indices(offsets, offsets[start] + limit)), start + 1)
        yield slice(start, stop)
        start = stop


def iter_text_slices(
    batches: Iterable[pa.Array], limit: int = 1 << 20
) -> Iterator[pa.Array]:
    """Yield whole texts in slices of about `limit` bytes to keep temporary arrays small."""
    for texts in batches:
        for row_slice in iter_bounded_slices(flatten_binary(texts)[1], limit):
            yield texts[row_slice]
