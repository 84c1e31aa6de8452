"""Arrays and a priority queue that spill to disk when they exceed a task's memory budget.

Spill files are anonymous temporary files in Spark's local directories. They are private to the task
that created them and are deleted when it ends.
"""

from __future__ import annotations

import os
import tempfile
import weakref
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
from numpy.typing import DTypeLike

from rowfence.llm.arrays import run_offsets


@dataclass(frozen=True)
class MemoryBudget:
    """Approximate memory limit, in bytes, for an external-memory computation."""

    memory_bytes: int

    @property
    def block(self) -> int:
        """Number of records processed per block."""
        return max(self.memory_bytes // 1024, 2)

    @property
    def buffer_bytes(self) -> int:
        """Number of bytes one array or queue may buffer before it spills."""
        return self.memory_bytes // 8


class SpillableArray:
    """An append-only array that can spill to disk and is read once writing is complete."""

    def __init__(self, dtype: DTypeLike, budget: MemoryBudget):
        self._dtype = np.dtype(dtype)
        self._limit = budget.buffer_bytes
        self._held = bytearray()
        self._file: BinaryIO | None = None
        self.size = 0

    @classmethod
    def of(
        cls, blocks: Iterable[np.ndarray], dtype: DTypeLike, budget: MemoryBudget
    ) -> np.ndarray:
        builder = cls(dtype, budget)
        for block in blocks:
            builder.append(block)
        return builder.array()

    def append(self, values: np.ndarray) -> None:
        self._held += np.ascontiguousarray(values, self._dtype).view(np.uint8).data
        self.size += len(values)
        if len(self._held) > self._limit or self._file:
            self._file = self._file or _open_spill_file(self)
            self._file.write(self._held)
            self._held.clear()

    def array(self) -> np.ndarray:
        """Return all appended values, memory-mapped if they have spilled to disk."""
        if self._file is None:
            return np.frombuffer(self._held, self._dtype)
        self._file.flush()
        return np.asarray(np.memmap(self._file, self._dtype, "r"))


class PriorityQueue:
    """A bucket queue of records with a `key` field, drained in ascending bucket order.

    Each of the sorted `pivots` has its own odd-numbered bucket, which may grow to any size. Keys
    between two pivots share an even-numbered bucket, which must fit in memory. Insertion order is
    preserved within each bucket.
    """

    def __init__(self, pivots: np.ndarray, dtype: DTypeLike, budget: MemoryBudget):
        self.pivots = pivots
        self.buckets = range(2 * len(pivots) + 1)
        self._dtype = np.dtype(dtype)
        self._budget = budget
        self._held = [bytearray() for _ in self.buckets]
        self._held_bytes = 0
        self._spilled: list[deque[tuple[int, int]]] = [deque() for _ in self.buckets]
        self._file: BinaryIO | None = None

    def push(self, records: np.ndarray) -> None:
        order, buckets, offsets = self._deal(records["key"])
        self._store(records.take(order), buckets, offsets)

    def holds(self, bucket: int) -> bool:
        return bool(self._spilled[bucket] or self._held[bucket])

    def pop(self, bucket: int) -> np.ndarray:
        """Pop records in FIFO order: about one block from a pivot bucket, or all from any other."""
        target_bytes = (
            self._budget.block * self._dtype.itemsize if bucket % 2 else np.inf
        )
        spill_segments = self._spilled[bucket]
        buffer = self._held[bucket]
        result = bytearray()
        while spill_segments and len(result) < target_bytes:
            result += os.pread(self._file.fileno(), *spill_segments.popleft())
        num_bytes = int(min(max(target_bytes - len(result), 0), len(buffer)))
        result += memoryview(buffer)[:num_bytes]
        del buffer[:num_bytes]
        self._held_bytes -= num_bytes
        return np.frombuffer(result, self._dtype)

    def drain(self) -> Iterator[np.ndarray]:
        """Pop and yield all records in blocks; no key in a block exceeds any key in a later one."""
        for bucket in self.buckets:
            while self.holds(bucket):
                yield self.pop(bucket)

    def _deal(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bucket the keys and return the stable sort order, non-empty buckets and their offsets."""
        pivot_idx = np.searchsorted(self.pivots, keys)
        buckets = 2 * pivot_idx + (self.pivots.take(pivot_idx, mode="clip") == keys)
        buckets = buckets.astype(np.min_scalar_type(len(self.buckets)))
        order = np.argsort(buckets, kind="stable")
        offsets = run_offsets(buckets[order])
        return order, buckets[order[offsets[:-1]]], offsets

    def _store(
        self, records: np.ndarray, buckets: np.ndarray, offsets: np.ndarray
    ) -> None:
        data = records.view(np.uint8).data
        byte_offsets = (offsets * records.itemsize).tolist()
        for bucket, start, end in zip(buckets.tolist(), byte_offsets, byte_offsets[1:]):
            self._held[bucket] += data[start:end]
        self._held_bytes += len(data)
        if self._held_bytes > self._budget.buffer_bytes:
            self._spill()

    def _spill(self) -> None:
        self._file = self._file or _open_spill_file(self)
        block_bytes = self._budget.block * self._dtype.itemsize
        for buffer, spill_segments in zip(self._held, self._spilled):
            for start in range(0, len(buffer), block_bytes):
                offset = self._file.tell()
                spill_segments.append(
                    (self._file.write(buffer[start : start + block_bytes]), offset)
                )
            buffer.clear()
        self._file.flush()
        self._held_bytes = 0


def iter_permuted_blocks(
    assignments: Iterable[tuple[np.ndarray, np.ndarray]],
    size: int,
    dtype: DTypeLike,
    budget: MemoryBudget,
) -> Iterator[tuple[int, np.ndarray]]:
    """Scatter (indices, values) pairs into an array of `size` zeros, yielding (start, block) pairs.

    The values are bucketed through a priority queue, so the output is written sequentially.
    """
    dtype = np.dtype(dtype)
    block_size = 2 * budget.block
    record_dtype = np.dtype(
        [
            ("key", np.min_scalar_type(-size - block_size)),
            ("value", f"V{dtype.itemsize}"),
        ]
    )
    queue = PriorityQueue(
        np.arange(0, size + 1, block_size, record_dtype["key"]), record_dtype, budget
    )
    for indices, values in assignments:
        records = np.empty(len(indices), record_dtype)
        records["key"], records["value"] = indices, values.view(record_dtype["value"])
        queue.push(records)
    for block_idx, start in enumerate(range(0, size, block_size)):
        block = np.zeros(min(block_size, size - start), record_dtype["value"])
        for records in (queue.pop(2 * block_idx + 1), queue.pop(2 * block_idx + 2)):
            block.put(records["key"] - start, records["value"])
        yield start, block.view(dtype)


def _open_spill_file(owner: object) -> BinaryIO:
    spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
    file = tempfile.TemporaryFile(dir=spill_dir or None)
    weakref.finalize(owner, file.close)
    return file
