"""Wavelet matrix: stores a sequence of ids as bit planes supporting access, rank and select.

Plane 0 holds the most significant bit of every id. For each subsequent plane, the ids are stably
partitioned by their bit in the previous plane, zeros first (Claude and Navarro, "The wavelet
matrix", 2012). Counting set bits therefore maps a position in one plane to the same id in the next.
A rank directory stores the cumulative popcount before each 512-bit block. It is one sixteenth the
size of the planes and makes that count a constant-time operation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_STRIDE = 128 * _BLOCK_BITS  # Ids per chunk, small enough to fit in the CPU cache.


@dataclass(frozen=True)
class WaveletMatrix:
    """`planes[level, block]` holds a block's words; `directory[level, block]` counts prior ones."""

    size: int
    planes: np.ndarray
    directory: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id), copy=False)
        levels = max_id.bit_length()
        num_blocks = len(ids) // _BLOCK_BITS + 1
        planes = np.zeros((levels, num_blocks, _BLOCK_WORDS), "<u8")
        for level, plane in enumerate(planes):
            plane_bytes = plane.ravel().view(np.uint8)
            zeros = [ids[:0]]
            ones = []
            for start in range(0, len(ids), _STRIDE):
                chunk = ids[start : start + _STRIDE]
                bits = chunk & (1 << (levels - 1 - level)) != 0
                packed = np.packbits(bits, bitorder="little")
                plane_bytes[start // 8 : start // 8 + len(packed)] = packed
                zeros.append(chunk.compress(~bits))
                ones.append(chunk.compress(bits))
            ids = np.concatenate(zeros + ones)
        directory = np.zeros((levels, num_blocks + 1), "<u4")
        directory[:, 1:] = np.bitwise_count(planes).sum(axis=2).cumsum(axis=1)
        return cls(len(ids), planes, directory)

    @classmethod
    def from_buffers(cls, size: int, planes: bytes, directory: bytes) -> WaveletMatrix:
        num_blocks = size // _BLOCK_BITS + 1
        return cls(
            size,
            np.frombuffer(planes, "<u8").reshape(-1, num_blocks, _BLOCK_WORDS),
            np.frombuffer(directory, "<u4").reshape(-1, num_blocks + 1),
        )

    @property
    def levels(self) -> int:
        return len(self.planes)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for level in range(self.levels):
            ones = self._ones_before(level, positions)
            bits = self._ones_before(level, positions + 1) - ones
            ids = 2 * ids + bits
            positions = np.where(bits, self._zeros(level) + ones, positions - ones)
        return ids

    def rank(self, token: int, end: int | None = None) -> int:
        """Count occurrences of `token` before position `end` (default: the whole sequence)."""
        start, stop = self._final_range(token, self.size if end is None else end)
        return stop - start

    def select(self, token: int, occurrences: np.ndarray) -> np.ndarray:
        """Return the positions of the zero-based `occurrences` of `token`, all below its `rank`."""
        positions = self._final_range(token, 0)[0] + occurrences
        for shift, level in enumerate(reversed(range(self.levels))):
            bit = token >> shift & 1
            positions = self._select_bits(
                level, bit, positions - bit * self._zeros(level)
            )
        return positions

    def decode(self) -> np.ndarray:
        """Reconstruct all ids by inverting each stable partition, starting from the last plane."""
        ids = np.zeros(self.size, np.min_scalar_type((1 << self.levels) - 1))
        for shift, level in enumerate(reversed(range(self.levels))):
            plane_bytes = self.planes[level].ravel().view(np.uint8)
            restored_ids = np.empty_like(ids)
            zeros = ids[: self._zeros(level)]
            ones = ids[self._zeros(level) :]
            ones |= 1 << shift
            for start in range(0, self.size, _STRIDE):
                chunk = restored_ids[start : start + _STRIDE]
                bits = np.unpackbits(
                    plane_bytes[start // 8 :], count=len(chunk), bitorder="little"
                )
                zero_idx = np.flatnonzero(bits == 0)
                one_idx = np.flatnonzero(bits.view(bool))
                chunk[zero_idx], zeros = zeros[: len(zero_idx)], zeros[len(zero_idx) :]
                chunk[one_idx], ones = ones[: len(one_idx)], ones[len(one_idx) :]
            ids = restored_ids
        return ids

    def _zeros(self, level: int) -> int:
        return self.size - int(self.directory[level, -1])

    def _ones_before(self, level: int, positions: np.ndarray) -> np.ndarray:
        blocks, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        prefix_lengths = np.clip(
            bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        )
        words = self.planes[level, blocks] << (64 - prefix_lengths).astype(np.uint64)
        return self.directory[level, blocks] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )

    def _final_range(self, token: int, end: int) -> tuple[int, int]:
        """Map the occurrences of `token` before `end` to their range after the last partition."""
        if not 0 <= token < 1 << self.levels:
            return 0, 0
        bounds = np.array([0, end])
        for level in range(self.levels):
            ones = self._ones_before(level, bounds)
            is_set = token >> (self.levels - 1 - level) & 1
            bounds = self._zeros(level) + ones if is_set else bounds - ones
        return int(bounds[0]), int(bounds[1])

    def _select_bits(self, level: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position in a plane of the occurrence of `bit` at each zero-based rank."""
        block_ranks = self.directory[level].astype(np.int64)
        if not bit:
            block_ranks = _BLOCK_BITS * np.arange(len(block_ranks)) - block_ranks
        blocks = np.searchsorted(block_ranks, ranks, "right") - 1
        words = self.planes[level, blocks] if bit else ~self.planes[level, blocks]
        ranks = ranks - block_ranks[blocks]
        counts = np.bitwise_count(words).astype(np.int64)
        precedes_target = counts.cumsum(axis=1) <= ranks[:, None]
        word_offsets = precedes_target.sum(axis=1)
        ranks = ranks - (counts * precedes_target).sum(axis=1)
        target_words = words[np.arange(len(words)), word_offsets]
        bits = np.unpackbits(target_words.view(np.uint8), bitorder="little").reshape(
            -1, 64
        )
        bit_offsets = (bits.cumsum(axis=1, dtype=np.uint8) <= ranks[:, None]).sum(
            axis=1
        )
        return _BLOCK_BITS * blocks + 64 * word_offsets + bit_offsets
