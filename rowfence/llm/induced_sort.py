"""External-memory suffix array and longest common prefix (LCP) construction by induced sorting.

A suffix is L-type if it is greater than its successor (the suffix at the next position), and S-type
otherwise. An S-type suffix that follows an L-type suffix is a leftmost S-type (LMS) suffix. Seeded
with the sorted LMS suffixes, an ascending pass induces the order of each L-type suffix from its
successor. These then seed a descending pass that induces the order of the S-type suffixes. The LMS
suffixes are sorted by recursing on a reduced text that is at most half as long (Bingmann, Fischer
and Osipov, "Inducing suffix and LCP arrays in external memory", 2013).

At every recursion level, both passes run block by block on a disk-backed priority queue. Each
suffix record caches its preceding symbols and an LCP value, always measured in bytes of the
original text. Everything else is scanned sequentially, so the text can be far larger than memory.
Random access is needed only at bucket boundaries, for runs within a bucket, and when a record's
cached symbols are exhausted.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np

from rowfence.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask
from rowfence.llm.spill import (
    MemoryBudget,
    PriorityQueue,
    SpillableArray,
    iter_permuted_blocks,
)

# `before` packs the preceding symbols, nearest in the low bits; 0 means there is nothing to induce.
# `lcp` is the LCP with the previous suffix in a stream. In a queue, it is their successors' LCP.
SUFFIX_DTYPE = np.dtype(
    [("position", "i8"), ("before", "u8"), ("key", "u4"), ("lcp", "u2")], align=True
)
PADDING = 8

_RANKED_DTYPE = np.dtype([("rank", "i8"), ("lcp", "u2")])
_CONTEXT = 7
_MAX_SAMPLE_GAP = _CONTEXT - 2
_SAMPLES_PER_PIVOT = 32
_UNBOUNDED = 1 << 62


def sort_suffixes(
    padded_text: np.ndarray, max_lcp: int, budget: MemoryBudget
) -> Iterator[np.ndarray]:
    """Return all suffixes of a byte array in descending order, as blocks of SUFFIX_DTYPE records.

    `padded_text` holds the text followed by PADDING extra bytes, and may be memory-mapped. LCP
    values are exact up to `max_lcp` and clamped to it beyond that.
    """
    size = len(padded_text) - PADDING
    if not 0 < max_lcp < 1 << 15 or size >= 1 << 32:
        raise ValueError(
            "Prefixes are compared up to 32,767 bytes, in texts of less than 4 GiB."
        )
    blocks = (
        padded_text[start:stop] + np.uint16(1)
        for start, stop in _iter_block_ranges(size, budget.block)
    )
    words = np.ndarray(size + 1, "<u8", padded_text, strides=1)
    symbols = _add_sentinels(blocks, np.uint16, budget)
    widths = np.ones(256, np.uint16)
    return (
        _sort(_Level(symbols, widths, None, words, max_lcp, budget))
        if size
        else iter(())
    )


@dataclass(frozen=True)
class _Level:
    """The text at one recursion level, whose suffixes map to suffixes of the original text.

    `symbols` are numbered from 1, with a zero sentinel at each end. `widths` holds the number of
    bytes each symbol spans, and `origins` the original byte offset of each position. `words` holds
    the eight bytes starting at each position of the original text. `cap` is the maximum LCP value.
    """

    symbols: np.ndarray
    widths: np.ndarray
    origins: np.ndarray | None
    words: np.ndarray
    cap: int
    budget: MemoryBudget

    @property
    def size(self) -> int:
        return len(self.symbols) - 2

    @property
    def alphabet(self) -> int:
        return len(self.widths)

    @property
    def bits(self) -> int:
        return self.alphabet.bit_length()

    @property
    def per_word(self) -> int:
        return min(64 // self.bits, _CONTEXT)

    def at(self, positions: np.ndarray, offset: int = 0) -> np.ndarray:
        return self.symbols.take(positions + (offset + 1), mode="clip")

    def origin(self, positions: np.ndarray) -> np.ndarray:
        return positions if self.origins is None else self.origins[positions]

    def packed(self, positions: np.ndarray, offsets: range) -> np.ndarray:
        word = np.zeros(len(positions), np.uint64)
        for offset in offsets:
            word <<= self.bits
            word |= self.at(positions, offset)
        return word

    def before(self, positions: np.ndarray) -> np.ndarray:
        return self.packed(positions, range(-self.per_word, 0))

    def contexts(self, positions: np.ndarray) -> np.ndarray:
        """Return a sort key for the _CONTEXT symbols starting at each position."""
        words = [
            self.packed(positions, range(*bounds))
            for bounds in _iter_block_ranges(_CONTEXT, self.per_word)
        ]
        if len(words) == 1:
            return words[0]
        return np.stack(words, axis=1).astype(">u8").view(f"S{8 * len(words)}").ravel()

    def common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the LCP of each suffix pair, up to `cap`, by comparing the original bytes."""
        left = self.origin(left)
        right = self.origin(right)
        max_lcp = np.minimum(len(self.words) - 1 - np.maximum(left, right), self.cap)
        lcp = np.zeros(len(left), np.int64)
        active = np.arange(len(left))
        offset = 0
        while len(active):
            diff_bits = (
                self.words[offset:][left[active]] ^ self.words[offset:][right[active]]
            )
            lcp[active] += np.bitwise_count(~diff_bits & diff_bits - 1) >> 3
            offset += 8
            active = active.compress((diff_bits == 0) & (max_lcp[active] > offset))
        return np.minimum(lcp, max_lcp)


def _sort(level: _Level) -> Iterator[np.ndarray]:
    seeds = _reverse_blocks(_sort_seeds(level), level.budget)
    ascending_pass = _InductionPass(level, descending=False)
    descending_pass = _InductionPass(level, descending=True)
    l_suffixes = map(
        descending_pass.rekeyed,
        _filter_marked_suffixes(ascending_pass.run(seeds), level.cap),
    )
    l_suffixes = _reverse_blocks(l_suffixes, level.budget)
    return (block for block, _ in descending_pass.run(l_suffixes))


def _sort_seeds(level: _Level) -> Iterator[np.ndarray]:
    """Return the LMS suffixes in descending order by sorting the suffixes of the reduced text."""
    samples = SpillableArray.of(_iter_sample_positions(level), np.int64, level.budget)
    budget = level.budget
    if len(samples) == 0:
        return iter(())

    def iter_ranks_by_sample(
        suffixes: Iterator[np.ndarray],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        next_rank = 0
        for block in suffixes:
            ranked = np.empty(len(block), _RANKED_DTYPE)
            ranked["rank"], ranked["lcp"] = (
                np.arange(next_rank, next_rank + len(block)),
                block["lcp"],
            )
            next_rank += len(block)
            yield block["position"], ranked

    def iter_records_by_rank() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        ranks = iter_ranks_by_sample(_sort(_reduce_level(level, samples)))
        for start, ranked in iter_permuted_blocks(
            ranks, len(samples), _RANKED_DTYPE, budget
        ):
            positions = samples[start : start + len(ranked)]
            records = np.empty(len(ranked), SUFFIX_DTYPE)
            records["position"], records["key"] = positions, level.at(positions)
            records["before"] = level.before(positions) * _is_seed(level, positions)
            records["lcp"] = ranked["lcp"]
            yield ranked["rank"], records

    blocks = iter_permuted_blocks(
        iter_records_by_rank(), len(samples), SUFFIX_DTYPE, budget
    )
    return _filter_marked_suffixes(
        ((block, block["before"] != 0) for _, block in blocks), level.cap
    )


def _iter_sample_positions(level: _Level) -> Iterator[np.ndarray]:
    """Yield the end positions of strictly decreasing runs, plus extra samples to fill long gaps.

    The samples include every LMS position. Limiting the gaps ensures that each sample's context
    determines the position of the next sample.
    """
    last_sample = np.zeros(0, np.int64)
    for start, stop in _iter_block_ranges(level.size, 2 * level.budget.block):
        window = level.symbols[start : stop + 2]
        local_minima = np.flatnonzero(
            (window[:-2] > window[1:-1]) & (window[1:-1] <= window[2:])
        )
        anchors = np.concatenate((last_sample, start + local_minima))
        counts = -(np.diff(anchors, append=stop) // -_MAX_SAMPLE_GAP)
        samples = np.repeat(anchors, counts) + _MAX_SAMPLE_GAP * concat_ranges(
            0, counts
        )
        yield samples[len(last_sample) :]
        last_sample = samples[-1:]


def _is_seed(level: _Level, positions: np.ndarray) -> np.ndarray:
    symbols = level.at(positions)
    next_symbols = level.at(positions, 1)
    is_descent = level.at(positions, -1) > symbols
    tied_indices = np.flatnonzero(is_descent & (symbols == next_symbols))
    run_ends = positions[tied_indices] + _measure_run_lengths(
        level.at, positions[tied_indices], 1, np.equal, _UNBOUNDED
    )
    next_symbols[tied_indices] = level.at(run_ends, 1)
    return is_descent & (symbols < next_symbols)


def _reduce_level(level: _Level, samples: np.ndarray) -> _Level:
    """Build the reduced text, with one symbol per sample: the dense rank of its context."""
    budget = level.budget
    widths = SpillableArray(np.uint16, level.budget)
    pivots = _choose_pivots(
        lambda indices: level.contexts(samples[indices]), len(samples), budget
    )
    record_dtype = np.dtype(
        [("key", pivots.dtype), ("sample", "u4"), ("width", "u2")], align=True
    )
    queue = PriorityQueue(pivots, record_dtype, budget)
    origins = SpillableArray(np.int64, budget)
    for start, stop in _iter_block_ranges(len(samples), budget.block):
        records, byte_offsets = np.zeros(stop - start, record_dtype), level.origin(
            samples[start : stop + 1]
        )
        records["key"] = level.contexts(samples[start:stop])
        records["sample"] = np.arange(start, stop)
        records["width"][: len(byte_offsets) - 1] = np.minimum(
            np.diff(byte_offsets), level.cap
        )
        queue.push(records)
        origins.append(byte_offsets[: stop - start])

    def iter_symbols_by_sample() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        prev_key = pivots[:0]
        for records in queue.drain():
            records = records.take(np.argsort(records["key"]))
            is_new_key = run_start_mask(np.concatenate((prev_key, records["key"])))[
                len(prev_key) :
            ]
            yield records["sample"], widths.size + np.cumsum(
                is_new_key, dtype=np.uint32
            )
            widths.append(records["width"].compress(is_new_key))
            prev_key = records["key"][-1:]

    symbol_blocks = iter_permuted_blocks(
        iter_symbols_by_sample(), len(samples), np.uint32, budget
    )
    symbols = _add_sentinels((block for _, block in symbol_blocks), np.uint32, budget)
    return replace(
        level, symbols=symbols, widths=widths.array(), origins=origins.array()
    )


class _SuffixQueue(PriorityQueue):
    """Priority queue that tracks the LCP of the successors of consecutive records in each bucket."""

    def __init__(self, pivots: np.ndarray, level: _Level):
        super().__init__(pivots, SUFFIX_DTYPE, level.budget)
        self._cap = np.uint16(level.cap)
        self._least_since_push = np.zeros(len(self.buckets), np.uint16)

    def push_induced(
        self, induced: np.ndarray, successors: np.ndarray, lcp: np.ndarray
    ) -> None:
        """Push suffixes induced from indices `successors` of a sorted block with LCP array `lcp`."""
        order, buckets, offsets = self._deal(induced["key"])
        induced = induced.take(order)
        range_ends = successors[order]
        range_starts = np.roll(range_ends, 1) + 1
        range_starts[offsets[:-1]] = 0
        minima = _range_minima(
            np.append(lcp, self._cap),
            np.concatenate((range_starts, range_ends[offsets[1:] - 1] + 1)),
            np.concatenate((range_ends, np.full(len(buckets), len(lcp)))),
        )
        minima[offsets[:-1]] = np.minimum(
            minima[offsets[:-1]], self._least_since_push[buckets]
        )
        induced["lcp"] = minima[: len(induced)]
        self._least_since_push = np.minimum(self._least_since_push, lcp.min())
        self._least_since_push[buckets] = minima[len(induced) :]
        self._store(induced, buckets, offsets)


class _InductionPass:
    """One induced-sorting pass. A descending pass reverses the alphabet so keys always ascend.

    Among suffixes with the same key, queued suffixes come first, then inner suffixes (those whose
    successor is in the same block), then seeds.
    """

    def __init__(self, level: _Level, descending: bool):
        self._level, self._descending = level, descending
        self._queue = _SuffixQueue(
            _choose_pivots(self._keys_at, level.size, level.budget), level
        )
        self._last_position = np.zeros(0, np.int64)

    def run(self, seeds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the seeds and all induced suffixes in sorted order, as (block, is_induced) pairs."""
        queue = self._queue
        block_size = self._level.budget.block
        empty = seeds[:0]
        if not self._descending:
            end_of_text = np.array([(self._level.size, 0, 0, 0)], SUFFIX_DTYPE)
            queue.push(self._predecessors(self._refilled(end_of_text)))
        upper_bounds = [
            *(queue.pivots[:, None] + [0, 1]).ravel().tolist(),
            self._level.alphabet + 1,
        ]
        for bucket, upper_bound in zip(queue.buckets, upper_bounds):
            bucket_seeds, seeds = np.split(
                seeds, [bisect_left(seeds["key"], upper_bound)]
            )
            if bucket % 2:
                while len(queued := queue.pop(bucket)):
                    max_steps = 0 if queue.holds(bucket) else block_size // len(queued)
                    yield self._step(queued, empty, upper_bound, max_steps)
                for start, stop in _iter_block_ranges(len(bucket_seeds), block_size):
                    yield self._step(empty, bucket_seeds[start:stop], upper_bound, 0)
            elif len(bucket_seeds) or queue.holds(bucket):
                yield self._step(
                    queue.pop(bucket), bucket_seeds, upper_bound, _UNBOUNDED
                )

    def rekeyed(self, block: np.ndarray) -> np.ndarray:
        block["key"] = self._keys(block["key"])
        return block

    def _keys(self, symbols: np.ndarray) -> np.ndarray:
        """Convert symbols to sort keys or back; the mapping is its own inverse."""
        symbols = symbols.astype(np.uint32, copy=False)
        return self._level.alphabet + 1 - symbols if self._descending else symbols

    def _keys_at(self, positions: np.ndarray) -> np.ndarray:
        return self._keys(self._level.at(positions))

    def _prior_keys(self, records: np.ndarray) -> np.ndarray:
        return self._keys(records["before"] & (1 << self._level.bits) - 1)

    def _refilled(self, records: np.ndarray) -> np.ndarray:
        exhausted = np.flatnonzero(records["before"] == 0)
        records["before"][exhausted] = self._level.before(
            records["position"][exhausted]
        )
        return records

    def _predecessors(self, records: np.ndarray) -> np.ndarray:
        records["key"] = self._prior_keys(records)
        records["position"] -= 1
        records["before"] >>= self._level.bits
        return self._refilled(records)

    def _inducing(
        self, records: np.ndarray, is_seed: np.ndarray, upper_bound: int
    ) -> np.ndarray:
        """Return the indices of records that induce a predecessor with a key below `upper_bound`."""
        prior_keys = self._prior_keys(records)
        return np.flatnonzero(
            (prior_keys >= records["key"] + is_seed) & (prior_keys < upper_bound)
        )

    def _step(
        self, queued: np.ndarray, seeds: np.ndarray, upper_bound: int, max_steps: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort one block and compute its LCP values.

        Suffixes induced within `max_steps` steps whose keys are below `upper_bound` join the block.
        The remaining induced suffixes are pushed onto the queue.
        """
        roots = _concat_blocks(queued, seeds)
        inner, successors = self._inner_suffixes(
            roots, len(queued), upper_bound, max_steps
        )
        records = (
            _concat_blocks(roots[: len(queued)], inner, roots[len(queued) :])
            if len(inner)
            else roots
        )
        order = _argsort_block(records["key"], len(queued), successors)
        block = records.take(order)
        is_queued = order < len(queued)
        is_seed = order >= len(queued) + len(inner)

        keys = block["key"]
        positions = block["position"]
        lcp = block["lcp"]
        can_derive_lcp = is_queued[:-1] & is_queued[1:] & (keys[:-1] == keys[1:])
        indices = np.flatnonzero(can_derive_lcp) + 1
        successor_lcp = _range_minima(
            queued["lcp"], order[indices - 1] + 1, order[indices]
        )
        widths = self._level.widths[self._keys(keys[indices]) - 1]
        lcp[indices] = np.minimum(widths + successor_lcp, self._level.cap)
        indices = np.flatnonzero(
            np.append(True, ~(can_derive_lcp | is_seed[:-1] & is_seed[1:]))
        )
        prev_positions = np.concatenate(
            (self._last_position, positions[indices[1:] - 1])
        )
        lcp[0], indices = 0, indices[len(indices) - len(prev_positions) :]
        lcp[indices] = self._level.common_prefixes(prev_positions, positions[indices])
        self._last_position = positions[-1:].copy()

        inducing = self._inducing(block, is_seed, self._level.alphabet + 1)
        self._queue.push_induced(
            self._predecessors(block.take(inducing)), inducing, lcp.copy()
        )
        return block, ~is_seed

    def _inner_suffixes(
        self, roots: np.ndarray, num_queued: int, upper_bound: int, max_steps: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the predecessor chains that stay in the block, and each suffix's successor index.

        The indices assume the chains are inserted between the queued roots and the seeds. Further
        induction continues from the last suffix of each chain instead of from its root.
        """

        def stays_in_block(keys: np.ndarray, prior_keys: np.ndarray) -> np.ndarray:
            return (prior_keys >= keys) & (prior_keys < upper_bound)

        chain_roots = self._inducing(
            roots, np.arange(len(roots)) >= num_queued, upper_bound if max_steps else 0
        )
        starts = roots["position"][chain_roots] - 1
        lengths = 1 + _measure_run_lengths(
            self._keys_at, starts, -1, stays_in_block, max_steps - 1
        )
        offsets = lengths_to_offsets(lengths)
        inner = np.zeros(offsets[-1], SUFFIX_DTYPE)
        inner["position"] = -concat_ranges(-starts, lengths)
        inner["key"] = self._keys_at(inner["position"])
        inner["before"][offsets[1:] - 1] = self._level.before(starts - lengths + 1)
        roots["before"][chain_roots] = 0
        successors = np.arange(num_queued - 1, num_queued - 1 + len(inner))
        successors[offsets[:-1]] = chain_roots + len(inner) * (
            chain_roots >= num_queued
        )
        return inner, successors


def _argsort_block(
    keys: np.ndarray, inner_start: int, inner_successors: np.ndarray
) -> np.ndarray:
    """Stably argsort by key, ordering tied inner suffixes by successor using prefix doubling."""
    indices = np.arange(len(keys))
    order = (
        np.sort(keys.astype(np.int64) << 32 | indices) & 0xFFFFFFFF
        if np.ptp(keys)
        else indices
    )
    if len(inner_successors) < 2:
        return order
    inner_stop = inner_start + len(inner_successors)
    ranks = np.empty_like(indices)
    successors = indices.copy()
    ranks[order], successors[inner_start:inner_stop] = indices, inner_successors
    slots = np.flatnonzero((order >= inner_start) & (order < inner_stop))
    tied_indices = order[slots]
    sort_keys = keys[order[slots]]
    while len(tied_indices):
        is_run_start = run_start_mask(sort_keys)
        order[slots], ranks[tied_indices] = tied_indices, np.maximum.accumulate(
            slots * is_run_start
        )
        is_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        tied_indices = tied_indices[is_tied]
        slots = slots[is_tied]
        sort_keys = ranks[tied_indices] << 32 | ranks[successors[tied_indices]]
        successors[tied_indices] = successors[successors[tied_indices]]
        refined_order = np.argsort(sort_keys)
        tied_indices = tied_indices[refined_order]
        sort_keys = sort_keys[refined_order]
    return order


def _measure_run_lengths(
    get_values: Callable[[np.ndarray], np.ndarray],
    starts: np.ndarray,
    step: int,
    predicate: Callable[[np.ndarray, np.ndarray], np.ndarray],
    max_steps: int,
) -> np.ndarray:
    """Count steps from each start, up to `max_steps`, while adjacent values satisfy `predicate`."""
    lengths = np.zeros(len(starts), np.int64)
    active = np.arange(len(starts))
    steps_taken = 0
    while len(active) and steps_taken < max_steps:
        stride = min(
            steps_taken + 1, max_steps - steps_taken, 1 + (1 << 16) // len(active)
        )
        values = get_values(
            starts[active]
            + step * np.arange(steps_taken, steps_taken + stride + 1)[:, None]
        )
        matched_steps = np.logical_and.accumulate(
            predicate(values[:-1], values[1:])
        ).sum(axis=0)
        lengths[active] += matched_steps
        active = active[matched_steps == stride]
        steps_taken = steps_taken + stride
    return lengths


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each inclusive [start, end] range, using a sparse table."""
    levels = np.frexp((ends - starts + 1).astype(np.float64))[1].astype(np.int64) - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level, (row, next_row) in enumerate(zip(table, table[1:])):
        half_width = 1 << level
        np.minimum(row[:-half_width], row[half_width:], out=next_row[:-half_width])
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts),
        table.take(row_offsets + ends + 1 - (1 << levels)),
    )


def _filter_marked_suffixes(
    marked_blocks: Iterable[tuple[np.ndarray, np.ndarray]], max_lcp: int
) -> Iterator[np.ndarray]:
    """Filter sorted blocks by their masks, recomputing the LCP between the remaining suffixes."""
    pending_lcp = 0
    for block, is_marked in marked_blocks:
        indices = np.flatnonzero(is_marked)
        lcp = np.minimum.reduceat(
            np.append(block["lcp"], np.uint16(max_lcp)), np.append(0, indices + 1)
        )
        lcp[0] = min(lcp[0], pending_lcp)
        filtered = block.take(indices)
        filtered["lcp"], pending_lcp = lcp[:-1], lcp[-1]
        yield filtered


def _reverse_blocks(blocks: Iterable[np.ndarray], budget: MemoryBudget) -> np.ndarray:
    """Concatenate and reverse sorted blocks, shifting LCP values by one to match the new order."""
    buffer = SpillableArray(SUFFIX_DTYPE, budget)
    last_record = np.zeros(0, SUFFIX_DTYPE)
    for block in blocks:
        records = _concat_blocks(last_record, block)
        records["lcp"][:-1] = records["lcp"][1:]
        buffer.append(records[:-1])
        last_record = records[-1:]
    buffer.append(last_record)
    return buffer.array()[::-1]


def _add_sentinels(
    blocks: Iterable[np.ndarray], dtype: type, budget: MemoryBudget
) -> np.ndarray:
    return SpillableArray.of(chain([np.zeros(1)], blocks, [np.zeros(1)]), dtype, budget)


def _concat_blocks(*blocks: np.ndarray) -> np.ndarray:
    """Concatenate blocks as raw bytes to avoid NumPy's field-by-field copy of structured arrays."""
    return np.concatenate(
        [block.view(f"V{SUFFIX_DTYPE.itemsize}") for block in blocks]
    ).view(SUFFIX_DTYPE)


def _choose_pivots(
    get_keys: Callable[[np.ndarray], np.ndarray], num_keys: int, budget: MemoryBudget
) -> np.ndarray:
    """Sample pivots that range-partition the keys into roughly one block per partition."""
    num_samples = _SAMPLES_PER_PIVOT * -(num_keys // -budget.block)
    sample_indices = np.random.default_rng(0).integers(num_keys, size=num_samples)
    return np.unique(np.sort(get_keys(np.sort(sample_indices)))[::_SAMPLES_PER_PIVOT])


def _iter_block_ranges(size: int, block_size: int) -> Iterator[tuple[int, int]]:
    return (
        (start, min(start + block_size, size)) for start in range(0, size, block_size)
    )
