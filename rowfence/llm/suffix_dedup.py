"""Substring deduplication with suffix arrays: remove passages that occur in an earlier document.

1. Documents are hash-partitioned into chunks. This is the only shuffle of the full text.
2. `anchors` routes candidate text segments so that identical windows land in the same shard.
3. `induced_sort` builds each shard's suffix array. Adjacent suffixes with a long enough common
   prefix start with the same window, which is a duplicate in all but the earliest document.
4. The duplicate spans are cogrouped with their source chunks and removed from the text.

To limit skew, a very frequent passage is salted across many shards. Each shard forwards only its
earliest copy of every window for comparison in a later round, so shard size does not grow with the
number of copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from rowfence.llm.anchors import (
    PIECE_SCHEMA,
    Chunk,
    extract_spans,
    build_piece_batch,
    route_pieces,
    compute_salt_bits,
)
from rowfence.llm.arrays import (
    to_binary_array,
    flatten_binary,
    lengths_to_offsets,
    find_item_indices,
    concat_ranges,
    run_start_mask,
)
from rowfence.llm.hashing import xxh64_fixed_length
from rowfence.llm.induced_sort import PADDING, sort_suffixes
from rowfence.llm.rows import text_bytes, unpack_row_struct
from rowfence.llm.spill import MemoryBudget, SpillableArray, iter_permuted_blocks
from rowfence.llm.workers import ship_library
from rowfence.session import shuffle_partitions

_REPEAT, _EARLIEST = 1, 2
_MAX_DOC_ID = (1 << 63) - 1
_SEGMENT_DTYPE = np.dtype([("doc_id", "i8"), ("chunk", "i4"), ("spread", "i4")])


@dataclass(frozen=True)
class PassageSearchConfig:
    """Configuration for the duplicate passage search. Only `window` affects the result.

    window: minimum length of a duplicate passage, in bytes.
    shard_bytes: text size at which a task starts a new shard, at the next route boundary.
    memory_bytes: memory budget for sorting a shard of any size; the excess spills to disk.
    fan_in_bits: one shard receives about 2 ** fan_in_bits of the documents sharing a passage.
    chunk_bytes: mean chunk size. By default it grows slowly with the corpus, up to 64 MiB.
    """

    window: int = 50
    shard_bytes: int = 2 << 20
    memory_bytes: int = 64 << 20
    fan_in_bits: int = 11
    chunk_bytes: int | None = None


def find_repeated_passages(
    documents: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return every row with the byte `spans` removed from `text` and the remaining bytes in `kept`.

    A byte is removed if it lies in a window that also occurs in a document with a smaller `doc_id`.
    Windows are matched on the original input and never cross document boundaries. `spans` holds
    maximal runs as (start, length). The two new columns replace `text` and any input columns with
    the same names.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    null ids sort last, and empty input returns no rows.
    """
    deduped_df = _deduplicate_passages(documents, search, whole_characters=False)
    return unpack_row_struct(deduped_df, "spans", "kept").drop("text")


def remove_repeated_passages(
    documents: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return the documents with the spans found by `find_repeated_passages` removed from `text`.

    A character that partly overlaps a span is removed entirely. Documents that lose all their
    text are dropped; those whose text was already null or empty are unchanged.
    """
    deduped_df = _deduplicate_passages(documents, search, whole_characters=True)
    deduped_df = deduped_df.filter("length(kept) > 0 OR size(spans) = 0")
    text = when(~col("row.text"), col("kept").cast("string"))
    return unpack_row_struct(
        deduped_df.withColumn("row", col("row").withField("text", text))
    )


def _deduplicate_passages(
    documents: DataFrame, search: PassageSearchConfig, whole_characters: bool
) -> DataFrame:
    """Return (row, spans, kept), where `row.text` is a flag for whether the text was null."""
    if search.window < 2 or search.fan_in_bits < 1:
        raise ValueError("A window needs two bytes at least, and the fan-in one bit.")
    spark = documents.sparkSession
    ship_library(spark)
    doc_count, total_bytes = documents.selectExpr(
        "count(1)", "coalesce(sum(octet_length(text)), 0)"
    ).first()
    chunk_count = _chunk_count(total_bytes, search, shuffle_partitions(spark))
    chunks = documents.select(
        pmod(xxhash64("doc_id", "text"), lit(chunk_count)).cast("int").alias("chunk"),
        coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID)).alias("doc_id"),
        text_bytes().alias("text"),
        struct("*").withField("text", isnull("text")).alias("row"),
    )
    output_schema = chunks.selectExpr(
        "row",
        "CAST(NULL AS ARRAY<STRUCT<start: LONG, length: LONG>>) spans",
        "BINARY(NULL) kept",
    ).schema
    chunks = chunks.groupBy("chunk")

    segments = route_pieces(chunks, chunk_count, search.window, search.fan_in_bits)
    segments = _match_routed_segments(segments.repartition("route"), search)
    for _ in range(
        ceil(compute_salt_bits(doc_count, search.fan_in_bits) / search.fan_in_bits)
    ):
        segments = _match_routed_segments(_route_and_prune_segments(segments), search)
    duplicates = segments.select(
        "chunk", explode("starts").alias("start"), "length"
    ).groupBy("chunk")
    return chunks.cogroup(duplicates).applyInArrow(
        partial(_remove_spans, whole_characters), output_schema
    )


def _match_routed_segments(
    segments: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Match segments within each partition. A total sort order keeps task retries deterministic."""
    sorted_segments = segments.sortWithinPartitions("route", "chunk", col("starts")[0])
    return sorted_segments.mapInArrow(partial(_match_shards, search), PIECE_SCHEMA)


def _route_and_prune_segments(segments: DataFrame) -> DataFrame:
    """Partition by route, dropping unresolved segments with no salt left and no other on their route."""
    route_size = count("*").over(Window.partitionBy("route"))
    counted_df = segments.withColumn("company", route_size)
    return counted_df.filter("company > 1 OR spread > 0 OR text IS NULL").drop(
        "company"
    )


def _chunk_count(
    total_bytes: int, search: PassageSearchConfig, num_partitions: int
) -> int:
    """Return the number of chunks.

    Chunk size scales with the square root of the corpus size, so that each pair of chunks still
    exchanges many anchors.
    """
    default_chunk_bytes = min(
        max(isqrt(512 * total_bytes), 4 << 20),
        64 << 20,
        max(total_bytes // num_partitions, 64 << 10),
    )
    return total_bytes // (search.chunk_bytes or default_chunk_bytes) + 1


def _match_shards(
    search: PassageSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Match segments sorted by route, yielding duplicate spans (null text) and unresolved segments."""
    shard, route = _SegmentShard(search), None
    for batch in batches:
        yield batch.filter(batch["text"].is_null())
        segments = batch.filter(batch["text"].is_valid())
        while len(segments):
            routes = segments["route"].to_numpy()
            if shard.size >= search.shard_bytes and routes[0] != route:
                yield from shard.matches()
                shard = _SegmentShard(search)
            ends = shard.size + np.cumsum(segments["length"].to_numpy())
            route = routes.take(np.searchsorted(ends, search.shard_bytes), mode="clip")
            split_index = np.searchsorted(routes, route, "right")
            shard.add(segments[:split_index])
            segments = segments[split_index:]
    yield from shard.matches()


class _SegmentShard:
    """A buffer of concatenated segments, spilled to disk if large, to search for identical windows."""

    def __init__(self, search: PassageSearchConfig):
        self._search = search
        self._budget = MemoryBudget(search.memory_bytes)
        self._text, self._pieces = SpillableArray(
            np.uint8, self._budget
        ), SpillableArray(_SEGMENT_DTYPE, self._budget)
        self._offsets, self._starts, self._start_offsets = (
            SpillableArray(np.int64, self._budget) for _ in range(3)
        )
        self._offsets.append(np.zeros(1))
        self._start_offsets.append(np.zeros(1))

    @property
    def size(self) -> int:
        return self._text.size

    def add(self, segments: pa.RecordBatch) -> None:
        data, offsets = flatten_binary(segments["text"])
        counts = segments["starts"].value_lengths().to_numpy()
        self._offsets.append(self._text.size + offsets[1:])
        self._text.append(data)
        self._start_offsets.append(self._starts.size + np.cumsum(counts))
        self._starts.append(segments["starts"].flatten().to_numpy())
        self._pieces.append(
            np.rec.fromarrays(
                [segments[name] for name in _SEGMENT_DTYPE.names], _SEGMENT_DTYPE
            )
        )

    def matches(self) -> Iterator[pa.RecordBatch]:
        size = self.size
        self._text.append(np.zeros(PADDING))
        for start, labels in iter_permuted_blocks(
            self._verdicts(), size, np.uint8, self._budget
        ):
            run_bounds = np.flatnonzero(
                np.diff(labels == _REPEAT, prepend=False, append=False)
            )
            yield self._repeats(
                start + run_bounds[::2], run_bounds[1::2] - run_bounds[::2]
            )
            yield self._undecided(start + np.flatnonzero(labels == _EARLIEST))

    def _verdicts(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield window positions labelled _REPEAT, or _EARLIEST for a salted window's first local copy.

        A group of identical windows may continue into the next block. Its earliest occurrences
        are buffered, and one of them is carried into that block to represent them all.
        """
        window = self._search.window
        offsets = self._offsets.array()
        segments = self._pieces.array()
        pending: list[tuple[np.ndarray, np.ndarray]] = []
        for block in sort_suffixes(self._text.array(), window, self._budget):
            representative = pending[0][0][:1] if pending else np.zeros(0, np.int64)
            positions = np.concatenate((representative, block["position"]))
            group_ids = np.concatenate(
                (np.zeros_like(representative), np.cumsum(block["lcp"] < window))
            )
            segment_indices = find_item_indices(offsets, positions)
            valid_indices = np.flatnonzero(
                positions + window <= offsets[1:][segment_indices]
            )
            positions = positions[valid_indices]
            metadata = segments.take(segment_indices[valid_indices])
            group_starts = np.flatnonzero(run_start_mask(group_ids[valid_indices]))
            min_doc_ids = np.minimum.reduceat(metadata["doc_id"], group_starts)
            is_duplicate = metadata["doc_id"] > np.repeat(
                min_doc_ids, np.diff(group_starts, append=len(valid_indices))
            )
            is_pending = (group_ids[valid_indices] == group_ids[-1]) & ~is_duplicate
            if pending and not is_pending[0]:
                yield from (
                    _select_reportable_matches(*entry, is_duplicate[0])
                    for entry in pending
                )
                pending = []
            yield _select_reportable_matches(
                positions, metadata["spread"] * ~is_pending, is_duplicate
            )
            if is_pending.any():
                pending.append((positions[is_pending], metadata["spread"][is_pending]))
        yield from (_select_reportable_matches(*entry, False) for entry in pending)

    def _located(
        self, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Map shard positions to (segment metadata, flattened chunk positions, list offsets)."""
        offsets = self._offsets.array()
        start_offsets = self._start_offsets.array()
        segment_indices = find_item_indices(offsets, positions)
        counts = start_offsets[segment_indices + 1] - start_offsets[segment_indices]
        starts = self._starts.array()[
            concat_ranges(start_offsets[segment_indices], counts)
        ]
        chunk_positions = starts + np.repeat(
            positions - offsets[segment_indices], counts
        )
        return (
            self._pieces.array().take(segment_indices),
            chunk_positions,
            lengths_to_offsets(counts),
        )

    def _repeats(
        self, positions: np.ndarray, window_counts: np.ndarray
    ) -> pa.RecordBatch:
        metadata, chunk_positions, offsets = self._located(positions)
        return build_piece_batch(
            metadata["doc_id"] ^ chunk_positions[offsets[:-1]],
            np.zeros(len(positions)),
            metadata["doc_id"],
            metadata["chunk"],
            pa.ListArray.from_arrays(offsets, chunk_positions),
            window_counts + self._search.window - 1,
            pa.nulls(len(positions), pa.binary()),
        )

    def _undecided(self, positions: np.ndarray) -> pa.RecordBatch:
        """Build one unresolved segment per distinct window per document, routed by the window's hash."""
        text = self._text.array()
        lengths = np.full(len(positions), self._search.window)
        windows = extract_spans(text, positions, lengths).dictionary_encode()
        metadata = self._pieces.array().take(
            find_item_indices(self._offsets.array(), positions)
        )
        dedup_keys = (metadata["chunk"], metadata["doc_id"], windows.indices.to_numpy())
        order = np.lexsort(dedup_keys)
        group_starts = np.flatnonzero(
            np.any([run_start_mask(key[order]) for key in dedup_keys], axis=0)
        )
        _, chunk_positions, offsets = self._located(positions[order])
        first_indices = order[group_starts]
        words = np.ndarray(len(text) - PADDING + 1, "<u8", text, strides=1)
        return build_piece_batch(
            xxh64_fixed_length(words, positions[first_indices], self._search.window),
            np.maximum(metadata["spread"][first_indices] - self._search.fan_in_bits, 0),
            metadata["doc_id"][first_indices],
            metadata["chunk"][first_indices],
            pa.ListArray.from_arrays(
                np.append(offsets[group_starts], len(chunk_positions)), chunk_positions
            ),
            lengths[first_indices],
            windows.take(first_indices).dictionary_decode(),
        )


def _select_reportable_matches(
    positions: np.ndarray, salt_bits: np.ndarray, is_duplicate: np.ndarray | bool
) -> tuple[np.ndarray, np.ndarray]:
    labels = np.where(
        is_duplicate, np.uint8(_REPEAT), np.uint8(_EARLIEST) * (salt_bits > 0)
    )
    reportable_indices = np.flatnonzero(labels > 0)
    return positions[reportable_indices], labels[reportable_indices]


def _remove_spans(
    whole_characters: bool, documents: pa.Table, duplicates: pa.Table
) -> pa.Table:
    chunk = Chunk.of(documents)
    duplicates = duplicates.sort_by("start")
    starts = duplicates["start"].to_numpy()
    ends = starts + duplicates["length"].to_numpy()
    row_indices = find_item_indices(chunk.offsets, starts)
    if whole_characters:
        starts = _align_to_char_boundaries(
            chunk.data, starts, -1, chunk.offsets[row_indices]
        )
        ends = _align_to_char_boundaries(
            chunk.data, ends, 1, chunk.offsets[row_indices + 1]
        )
    ends = np.maximum.accumulate(ends)
    is_span_start = run_start_mask(row_indices)
    is_span_start[1:] |= starts[1:] > ends[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    row_indices = row_indices[is_span_start]

    bounds = np.concatenate(
        ([0], np.stack((starts, ends), axis=1).ravel(), [len(chunk.data)])
    )
    retained_bytes = chunk.data[
        np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    ]
    span_offsets = np.searchsorted(row_indices, np.arange(len(chunk.offsets)))
    spans = pa.StructArray.from_arrays(
        [starts - chunk.offsets[row_indices], ends - starts], ["start", "length"]
    )
    return pa.table(
        {
            "row": chunk.rows,
            "spans": pa.ListArray.from_arrays(span_offsets, spans),
            "kept": to_binary_array(
                retained_bytes,
                chunk.offsets - lengths_to_offsets(ends - starts)[span_offsets],
            ),
        }
    )


def _align_to_char_boundaries(
    data: np.ndarray, positions: np.ndarray, step: int, limits: np.ndarray
) -> np.ndarray:
    """Move positions past UTF-8 continuation bytes (at most three per character)."""
    for _ in range(3):
        is_continuation = (positions != limits) & (
            data.take(positions, mode="clip") >> 6 == 0b10
        )
        positions = positions + step * is_continuation
    return positions
