"""Partition text so that identical windows from anywhere in the corpus land in the same shard.

A window's anchor is its minimizer: the half-window substring whose prefix has the smallest hash.
It depends only on the window's bytes, so identical windows have identical anchors, and adjacent
windows usually share one. Each anchor is routed by the location of its first occurrence, which
keeps a duplicated passage contiguous. Windows whose anchor is in only one document are not routed.

Anchors are compared by hash. A collision only shuffles extra text; it never causes a false match.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.group import GroupedData

from rowfence.llm.arrays import (
    to_binary_array,
    flatten_binary,
    find_item_indices,
    concat_ranges,
    run_start_mask,
    run_offsets,
)
from rowfence.llm.hashing import avalanche, to_sliding_words, xxh64_fixed_length

# A piece is a run of complete windows that occurs at each offset in `starts` within its chunk.
# Pieces that must be compared are salted by document ID across 2 ** `spread` routes.
PIECE_SCHEMA = "route long, spread int, doc_id long, chunk int, starts array<long>, length long, text binary"

_MESSAGE_SCHEMA = "bucket int, chunk int, records binary"
_OCCURRENCE_DTYPE = np.dtype([("tag", "<u4"), ("region", "<u2"), ("documents", "<u2")])
_ROUTING_DTYPE = np.dtype([("tag", "<u4"), ("meeting", "<u4"), ("spread", "u1")])
_REGION_BYTES = 1 << 12
_WINDOW_BATCH_SIZE = 1 << 15
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_32_MASK = 0xFFFFFFFF


@dataclass(frozen=True)
class Chunk:
    """A group of documents concatenated in a deterministic order."""

    number: int
    doc_ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    rows: pa.ChunkedArray

    @classmethod
    def of(cls, documents: pa.Table) -> Chunk:
        documents = documents.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        chunk_id = documents["chunk"][0].as_py()
        doc_ids = documents["doc_id"].to_numpy()
        return cls(
            chunk_id, doc_ids, *flatten_binary(documents["text"]), documents["row"]
        )


def route_pieces(
    chunks: GroupedData, buckets: int, window: int, fan_in_bits: int
) -> DataFrame:
    """Return pieces covering every window that may occur in multiple documents; see PIECE_SCHEMA.

    An anchor found in more than 2 ** `fan_in_bits` documents is salted across several routes.
    """

    def collect_occurrences(documents: pa.Table) -> pa.Table:
        return _collect_anchor_occurrences(Chunk.of(documents), window, buckets)

    def assign_routes(messages: pa.Table) -> pa.Table:
        return _route_shared_anchors(messages, fan_in_bits)

    def extract_chunk_pieces(documents: pa.Table, messages: pa.Table) -> pa.Table:
        return _extract_pieces(Chunk.of(documents), messages, window, buckets)

    occurrences = chunks.applyInArrow(collect_occurrences, _MESSAGE_SCHEMA)
    routes = occurrences.groupBy("bucket").applyInArrow(assign_routes, _MESSAGE_SCHEMA)
    return chunks.cogroup(routes.groupBy("chunk")).applyInArrow(
        extract_chunk_pieces, PIECE_SCHEMA
    )


def compute_salt_bits(doc_counts: np.ndarray | int, fan_in_bits: int) -> np.ndarray:
    """Return log2 of the number of routes for each anchor, given its document count.

    Salting adds an extra stage, so it applies only above the fan-in limit. Each route then gets a
    quarter of that limit, because each near-duplicate contributes several pieces.
    """
    required_bits = np.frexp(np.maximum(doc_counts - 1, 0) >> fan_in_bits)[1]
    return np.where(required_bits > 0, required_bits + 2, 0)


def build_piece_batch(
    route_keys: np.ndarray,
    salt_bits: np.ndarray,
    doc_ids: np.ndarray,
    chunk_ids: np.ndarray,
    starts: pa.ListArray,
    lengths: np.ndarray,
    texts: pa.Array,
) -> pa.RecordBatch:
    salts = (
        avalanche(doc_ids.astype(np.uint64))
        & (np.uint64(1) << salt_bits.astype(np.uint64)) - 1
    )
    return pa.record_batch(
        {
            "route": (avalanche(route_keys.astype(np.uint64)) + salts).view(np.int64),
            "spread": salt_bits.astype(np.int32),
            "doc_id": doc_ids,
            "chunk": chunk_ids.astype(np.int32),
            "starts": starts,
            "length": lengths,
            "text": texts,
        }
    )


def extract_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    view = memoryview(data)
    spans = zip(starts.tolist(), lengths.tolist())
    return pa.array(
        [view[pos : pos + length].tobytes() for pos, length in spans], pa.binary()
    )


def _segment_by_anchor(
    chunk: Chunk, window: int, buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and (bucket, tag) key of each run of windows sharing an anchor."""
    is_partial = np.zeros(len(chunk.data), bool)
    tail_lengths = np.minimum(np.diff(chunk.offsets), window - 1)
    is_partial[concat_ranges(chunk.offsets[1:] - tail_lengths, tail_lengths)] = True
    words = to_sliding_words(np.concatenate((chunk.data, np.zeros(window, np.uint8))))
    anchor_size = (window + 1) // 2
    runs = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for offset in range(0, len(chunk.data), _WINDOW_BATCH_SIZE):
        partial_mask = is_partial[offset : offset + _WINDOW_BATCH_SIZE]
        positions = _find_minimizer_positions(
            words[offset:], len(partial_mask), window - anchor_size + 1, anchor_size
        )
        starts = np.flatnonzero(
            run_start_mask(positions) | run_start_mask(partial_mask)
        )
        runs.append(
            (
                offset + starts,
                xxh64_fixed_length(words[offset:], positions[starts], anchor_size),
            )
        )
    starts, hashes = map(np.concatenate, zip(*runs))
    keys = ((hashes >> 32) % buckets << 32 | hashes & _LOW_32_MASK).view(np.int64)
    is_run_start = run_start_mask(keys) | run_start_mask(is_partial[starts])
    starts = starts[is_run_start]
    keys = keys[is_run_start]
    is_full = ~is_partial[starts]
    return (
        starts[is_full],
        np.append(starts, len(chunk.data))[1:][is_full],
        keys[is_full],
    )


def _find_minimizer_positions(
    words: np.ndarray, num_windows: int, num_candidates: int, anchor_size: int
) -> np.ndarray:
    """Return each window's leftmost minimum-hash position among its `num_candidates` positions."""
    multiplier = (_ODD_MULTIPLIER << 8 * max(8 - anchor_size, 0)) % (1 << 64)
    minima = words[: num_windows + num_candidates - 1] * np.uint64(multiplier)
    minima.view("<u4")[::2] = np.arange(len(minima), dtype=np.uint32)
    covered = 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima.astype(np.uint32)


def _collect_anchor_occurrences(chunk: Chunk, window: int, buckets: int) -> pa.Table:
    """Return the first location and document count of each distinct anchor in a chunk."""
    starts, _, keys = _segment_by_anchor(chunk, window, buckets)
    doc_indices = np.repeat(
        np.arange(len(chunk.doc_ids)), np.diff(np.searchsorted(starts, chunk.offsets))
    )
    order = np.argsort(keys)
    is_first = run_start_mask(keys[order])
    order = np.sort(np.cumsum(is_first) << 32 | order) & _LOW_32_MASK
    first_indices = order[is_first]
    doc_counts = np.diff(
        run_offsets(keys[order[is_first | run_start_mask(doc_indices[order])]])
    )
    records = np.empty(len(first_indices), _OCCURRENCE_DTYPE)
    records["tag"], records["region"] = (
        keys[first_indices],
        starts[first_indices] // _REGION_BYTES,
    )
    records["documents"] = np.minimum(doc_counts, np.iinfo(np.uint16).max)
    offsets = run_offsets(keys[first_indices] >> 32)
    return _pack_messages(
        keys[first_indices[offsets[:-1]]] >> 32, chunk.number, records, offsets
    )


def _route_shared_anchors(messages: pa.Table, fan_in_bits: int) -> pa.Table:
    """Build per-chunk routing messages for this bucket's anchors found in multiple documents."""
    occurrences, chunk_ids = _unpack_messages(messages, _OCCURRENCE_DTYPE, "chunk")
    sort_keys = occurrences["tag"].astype(np.int64) << 32 | np.arange(len(occurrences))
    order = np.sort(sort_keys) & _LOW_32_MASK
    occurrences = occurrences.take(order)
    chunk_ids = chunk_ids[order]
    offsets = run_offsets(occurrences["tag"])
    doc_counts = np.add.reduceat(
        occurrences["documents"].astype(np.int64), offsets[:-1]
    )
    first_locations = np.minimum.reduceat(
        chunk_ids << 16 | occurrences["region"], offsets[:-1]
    )

    shared_anchors = np.flatnonzero(doc_counts > 1)
    sizes = np.diff(offsets)[shared_anchors]
    occurrence_indices = concat_ranges(offsets[shared_anchors], sizes)
    anchor_indices = np.repeat(shared_anchors, sizes)
    records = np.empty(len(occurrence_indices), _ROUTING_DTYPE)
    records["tag"] = occurrences["tag"][occurrence_indices]
    records["spread"] = compute_salt_bits(doc_counts[anchor_indices], fan_in_bits)
    records["meeting"] = avalanche(
        (first_locations[anchor_indices] << 8 | records["spread"]).view(np.uint64)
    )
    order = np.argsort(chunk_ids[occurrence_indices])
    target_chunks = chunk_ids[occurrence_indices[order]]
    offsets = run_offsets(target_chunks)
    return _pack_messages(
        messages["bucket"][0].as_py(),
        target_chunks[offsets[:-1]],
        records[order],
        offsets,
    )


def _extract_pieces(
    chunk: Chunk, messages: pa.Table, window: int, buckets: int
) -> pa.Table:
    """Extract the windows with a routed anchor, merging adjacent windows that share a route."""
    starts, ends, keys = _segment_by_anchor(chunk, window, buckets)
    routes, source_buckets = _unpack_messages(messages, _ROUTING_DTYPE, "bucket")
    route_indices = pc.index_in(keys, pa.array(source_buckets << 32 | routes["tag"]))
    is_routed = route_indices.is_valid().to_numpy(zero_copy_only=False)
    starts, ends = starts[is_routed], ends[is_routed]
    routes = routes[route_indices.drop_null().to_numpy()]

    is_run_start = run_start_mask(routes["meeting"]) | run_start_mask(routes["spread"])
    is_run_start[1:] |= starts[1:] != ends[:-1]
    starts = starts[is_run_start]
    routes = routes[is_run_start]
    lengths = ends[np.roll(is_run_start, -1)] - starts + window - 1
    pieces = build_piece_batch(
        routes["meeting"],
        routes["spread"],
        chunk.doc_ids[find_item_indices(chunk.offsets, starts)],
        np.full(len(starts), chunk.number),
        pa.ListArray.from_arrays(np.arange(len(starts) + 1), starts),
        lengths,
        extract_spans(chunk.data, starts, lengths),
    )
    return pa.table(pieces)


def _pack_messages(
    buckets: np.ndarray | int,
    chunk_ids: np.ndarray | int,
    records: np.ndarray,
    offsets: np.ndarray,
) -> pa.Table:
    """Pack the records for each (bucket, chunk) pair into one row to reduce shuffle overhead."""
    buckets, chunk_ids = np.broadcast_arrays(buckets, chunk_ids)
    key_columns = {
        "bucket": buckets.astype(np.int32),
        "chunk": chunk_ids.astype(np.int32),
    }
    return pa.table(key_columns | {"records": to_binary_array(records, offsets)})


def _unpack_messages(
    messages: pa.Table, dtype: np.dtype, sender_column: str
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_binary(messages["records"])
    senders = messages[sender_column].to_numpy().astype(np.int64)
    return data.view(dtype), np.repeat(senders, np.diff(offsets) // dtype.itemsize)
