"""Near-duplicate detection using SimHash over word shingles.

Documents are first grouped by fingerprint. `pigeonhole` then finds edges between the distinct
fingerprints, and each connected component of that graph is a cluster of near duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, row_number

from rowfence.llm.arrays import (
    flatten_binary,
    lengths_to_offsets,
    concat_ranges,
    iter_text_slices,
)
from rowfence.llm.hashing import xxh64
from rowfence.llm.pigeonhole import BITS, find_spanning_edges
from rowfence.llm.rows import filter_kept_documents, row_key, text_bytes
from rowfence.llm.workers import ship_library
from rowfence.operators.components import connected_components
from rowfence.operators.joins import join_lookup
from rowfence.operators.materialize import written

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_LOW_BIT_OF_EACH_BYTE = 0x0101010101010101


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row of `documents`.

    Text is split on ASCII whitespace and ASCII letters are lowercased. A text shorter than a shingle
    counts as one shingle. A fingerprint bit is set if it is set in more than half of the shingle
    hashes. Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is
    the smallest id in the connected component.

    Null, empty and blank texts have fingerprint 0, which is matched like any other. Duplicate rows
    are preserved, and `component_id` is null only if every id in the component is null. Other
    columns are ignored; empty input produces no rows.
    """
    return _cluster_by_fingerprint(documents, shingle_words, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one unmodified row per `find_near_duplicates` cluster, choosing the smallest id."""
    row_num = row_number().over(
        Window.partitionBy("component", "doc_id").orderBy("row_key")
    )
    is_canonical = col("doc_id").eqNullSafe(col("component_id")) & (row_num == 1)
    keep_flags = _cluster_by_fingerprint(
        documents, shingle_words, max_distance
    ).withColumn("kept", is_canonical)
    return filter_kept_documents(documents, keep_flags)


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute the SimHash of each text in a binary array as a signed 64-bit integer."""
    normalised = [b" ".join([*text.as_py().lower().split(), b""]) for text in texts]
    data, offsets = flatten_binary(pa.array(normalised, pa.large_binary()))
    word_ends = np.flatnonzero(data == ord(" "))
    word_offsets = np.searchsorted(word_ends, offsets)
    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    first_word_idx = concat_ranges(word_offsets[:-1], shingle_counts)
    starts = np.append(0, word_ends + 1)[first_word_idx]
    ends = word_ends[
        first_word_idx
        + np.repeat(np.minimum(word_counts, shingle_words) - 1, shingle_counts)
    ]
    bit_counts = _count_set_bits(
        xxh64(data, starts, ends - starts, _SEED), lengths_to_offsets(shingle_counts)
    )
    return np.packbits(
        2 * bit_counts > shingle_counts[:, None], bitorder="little"
    ).view("<i8")


def _count_set_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the hashes with each bit set, for each segment between consecutive offsets.

    Each sum packs eight one-byte counters, so it covers at most 255 hashes to avoid overflow.
    """
    boundaries = np.union1d(offsets, np.arange(0, len(hashes), 255))
    counts = np.zeros((len(boundaries), BITS), np.int64)
    for shift in range(8):
        packed_counts = np.add.reduceat(
            hashes >> shift & _LOW_BIT_OF_EACH_BYTE, boundaries[:-1]
        )
        counts[1:, shift::8] = packed_counts.astype("<u8").view(np.uint8).reshape(-1, 8)
    return np.diff(counts.cumsum(axis=0)[np.searchsorted(boundaries, offsets)], axis=0)


def _fingerprint_column(shingle_words: int) -> Column:
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            yield pa.array(compute_fingerprints(texts, shingle_words))

    return arrow_udf(simhash, "long")(text_bytes()).alias("fingerprint")


def _cluster_by_fingerprint(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, fingerprint, `component` and `component_id`.

    `component` is a representative fingerprint of the row's cluster.
    """
    if shingle_words < 1:
        raise ValueError(f"A shingle needs one word at least, not {shingle_words}.")
    ship_library(documents.sparkSession)
    fingerprints, _ = written(
        documents.select("doc_id", row_key(), _fingerprint_column(shingle_words))
    )
    distinct_fingerprints, _ = written(
        fingerprints.groupBy("fingerprint").agg(
            expr("min(doc_id) AS first_id"), expr("count(1) AS n")
        )
    )
    edges = find_spanning_edges(
        distinct_fingerprints.select("fingerprint"), max_distance
    )
    labels = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members, _ = written(
        distinct_fingerprints.join(labels, "fingerprint", "left")
        .filter("component IS NOT NULL OR n > 1")
        .selectExpr(
            "fingerprint", "first_id", "coalesce(component, fingerprint) AS component"
        )
    )
    component_ids = members.groupBy("component").agg(
        expr("min(first_id) AS component_id")
    )
    component_lookup = join_lookup(members.drop("first_id"), component_ids, "component")
    return join_lookup(
        fingerprints, component_lookup, "fingerprint", "left"
    ).withColumns(
        {
            "component": coalesce("component", "fingerprint"),
            "component_id": coalesce("component_id", "doc_id"),
        }
    )
