"""Distributed construction of a Bloom filter for potentially duplicate digests.

Each digest sets four bits in a wide filter. Each task emits the bits it set once and those it set
more than once, and these partial filters are merged by segment. A duplicate digest sets all of its
bits at least twice. Few other bits are set twice, so the result can be folded into a much smaller
filter, and only that filter is collected and broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from rowfence.llm.arrays import to_binary_array, flatten_binary, run_offsets

DEFAULT_FILTER_BYTES = 128 << 20

_WIDE_BITS_PER_ROW = 64
_FOLDED_BITS_PER_ROW = 8
_SEGMENT_BITS = 1 << 24
_BATCHES_PER_PARTIAL_FILTER = 32


def build_duplicate_filter_udf(
    digests: DataFrame, num_rows: int, filter_bytes: int = DEFAULT_FILTER_BYTES
) -> Callable[[Column | str], Column]:
    """Wrap the predicate from `build_duplicate_filter` in an Arrow UDF."""
    return arrow_udf(build_duplicate_filter(digests, num_rows, filter_bytes), "boolean")


def build_duplicate_filter(
    digests: DataFrame, num_rows: int, filter_bytes: int
) -> Callable[[pa.Array], pa.Array]:
    """Build a predicate matching every duplicate 32-byte `digest` in about `num_rows` rows.

    The filter size is capped at `filter_bytes`. An undersized filter produces more false
    positives, but never false negatives.
    """
    wide_bits = 1 << (_WIDE_BITS_PER_ROW * max(num_rows, 8)).bit_length()
    max_bits = max(min(2 * _FOLDED_BITS_PER_ROW * num_rows, 8 * filter_bytes), 64)
    num_bits = 1 << (max_bits.bit_length() - 1)
    duplicate_bits = (
        digests.select("digest")
        .mapInArrow(
            partial(_build_partial_filters, wide_bits), "segment long, marks binary"
        )
        .groupBy("segment")
        .applyInArrow(_merge_segment, "bit long")
    )
    bits_by_word = duplicate_bits.groupBy(expr(f"INT(bit % {num_bits} DIV 64) AS word"))
    bitmasks = bits_by_word.agg(
        expr("bit_or(shiftleft(1L, INT(bit % 64))) AS bits")
    ).toArrow()
    words = np.zeros(num_bits // 64, np.uint64)
    words[bitmasks["word"].to_numpy()] = bitmasks["bits"].to_numpy().view(np.uint64)
    filter_bc = digests.sparkSession.sparkContext.broadcast(words)

    def may_be_duplicate(column: pa.Array) -> pa.Array:
        word, bit = np.divmod(_get_bit_positions(column, num_bits), 64)
        return pa.array((filter_bc.value[word] >> bit & 1).all(axis=1))

    return may_be_duplicate


def _get_bit_positions(digests: pa.Array, size: int) -> np.ndarray:
    """Return four bit positions per digest. Power-of-two sizes keep them valid after folding."""
    return flatten_binary(digests)[0].view("<u8").reshape(-1, 4) & np.uint64(size - 1)


def _build_partial_filters(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the set bits of each segment, encoded as 2 * position, plus 1 if set more than once."""
    for group in batched(batches, _BATCHES_PER_PARTIAL_FILTER):
        positions = np.concatenate(
            [_get_bit_positions(batch["digest"], size) for batch in group]
        )
        bits, counts = np.unique(positions.astype(np.int64), return_counts=True)
        segments, local_bits = np.divmod(bits, _SEGMENT_BITS)
        offsets = run_offsets(segments)
        encoded_bits = to_binary_array(
            (2 * local_bits + (counts > 1)).astype("<u4"), offsets
        )
        yield pa.record_batch(
            {"segment": segments[offsets[:-1]], "marks": encoded_bits}
        )


def _merge_segment(partial_filters: pa.Table) -> pa.Table:
    """Return a segment's bits that were set more than once, within or across partial filters."""
    bits, is_duplicate = np.divmod(
        np.sort(flatten_binary(partial_filters["marks"])[0].view("<u4")), 2
    )
    is_duplicate[1:] |= bits[1:] == bits[:-1]
    first_bit = partial_filters["segment"][0].as_py() * _SEGMENT_BITS
    return pa.table(
        {"bit": first_bit + np.unique(bits[is_duplicate > 0]).astype(np.int64)}
    )
