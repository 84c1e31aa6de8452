"""Vectorized XXH64 hashing of many spans of a single byte array.

A corpus has about one word or shingle per six bytes. Calling the `xxhash` library or Spark's
`xxhash64` for each one is several times slower than these array operations.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import xxhash

from rowfence.llm.arrays import run_offsets

# The five primes of the XXH64 specification.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4 = 0x85EBCA77C2B2AE63
_P5 = 0x27D4EB2F165667C5

_LONG_INPUT_BYTES = 255
_SMALL_BATCH_SIZE = 64


def to_sliding_words(data: np.ndarray) -> np.ndarray:
    """Return the little-endian 64-bit word at each byte offset, zero-padded past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def xxh64(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return the unsigned hash of `data[start : start + length]` for each start and length."""
    words = to_sliding_words(data)
    view = memoryview(data)
    hashes = np.empty(len(starts), np.uint64)
    sizes = np.minimum(lengths, _LONG_INPUT_BYTES).astype(np.uint8)
    order = np.argsort(sizes, kind="stable")
    for batch_start, batch_end in pairwise(run_offsets(sizes[order])):
        batch = order[batch_start:batch_end]
        if len(batch) > _SMALL_BATCH_SIZE and sizes[batch[0]] < _LONG_INPUT_BYTES:
            hashes[batch] = xxh64_fixed_length(
                words, starts[batch], int(sizes[batch[0]]), seed
            )
        else:
            spans = zip(starts[batch].tolist(), lengths[batch].tolist())
            digests = (
                xxhash.xxh64_intdigest(view[pos : pos + size], seed)
                for pos, size in spans
            )
            hashes[batch] = np.fromiter(digests, np.uint64)
    return hashes


def xxh64_fixed_length(
    words: np.ndarray, starts: np.ndarray, length: int, seed: int = 0
) -> np.ndarray:
    """Compute `xxh64` for spans of equal length, given `words` from `to_sliding_words`."""

    def init_accumulator(value: int) -> np.ndarray:
        return np.full(len(starts), value % (1 << 64), np.uint64)

    stripes_end = length - length % 32
    state = init_accumulator(seed + _P5)
    if stripes_end:
        lanes = [init_accumulator(seed + delta) for delta in (_P1 + _P2, _P2, 0, -_P1)]
        for pos in range(0, stripes_end, 8):
            lanes[pos // 8 % 4] = _xxh64_round(lanes[pos // 8 % 4], words[pos:][starts])
        state = sum(
            _rotate_left(lane, bits) for lane, bits in zip(lanes, (1, 7, 12, 18))
        )
        for lane in lanes:
            state = (state ^ _xxh64_round(0, lane)) * _P1 + _P4
    state += length
    for pos in range(stripes_end, length - 7, 8):
        state = (
            _rotate_left(state ^ _xxh64_round(0, words[pos:][starts]), 27) * _P1 + _P4
        )
    tail = words[length - length % 8 :][starts]
    if length & 4:
        state = _rotate_left(state ^ (tail & 0xFFFFFFFF) * _P1, 23) * _P2 + _P3
        tail >>= 32
    for _ in range(length & 3):
        state = _rotate_left(state ^ (tail & 0xFF) * _P5, 11) * _P1
        tail >>= 8
    return avalanche(state)


def avalanche(state: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values so that every output bit depends on every input bit."""
    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return state ^ state >> 32


def _xxh64_round(lane: np.ndarray | int, word: np.ndarray) -> np.ndarray:
    return _rotate_left(word * _P2 + lane, 31) * _P1


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)
