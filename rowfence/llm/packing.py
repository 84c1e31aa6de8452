"""Pack documents into fixed-size training sequences using best-two-fit bin packing.

Each sequence is filled greedily with the longest pieces that fit. Its shortest piece is then
swapped for the best-fitting pair of unpacked pieces, if that leaves less unused capacity (Friesen
and Langston, "Analysis of a compound bin packing algorithm", 1991).

Pieces of equal length are interchangeable, so the packing is planned on a histogram with one entry
per possible length. The result matches a single sequential run over the whole corpus, while Spark
counts, ranks and assigns the pieces themselves.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    posexplode,
    sequence,
    xxhash64,
)

from rowfence.llm.rows import rank_by_hash, unpack_row_struct, row_struct
from rowfence.llm.tokenizing import TOKEN_ID_DTYPE, Vocabulary, encode_text, token_count
from rowfence.operators.materialize import written

_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "abreast",
    "first_offset",
)


def pack_documents(
    documents_df: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most `capacity` tokens.

    Returns one (doc_id, piece, start, length, ids, sequence_id, offset) row per piece. See
    `split_into_pieces` and `pack_pieces`.
    """
    return pack_pieces(split_into_pieces(documents_df, vocabulary, capacity), capacity)


def split_into_pieces(
    documents_df: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenize each document and split it every `capacity` tokens.

    Returns one (doc_id, piece, start, length, ids) row per piece. Null or empty text produces one
    piece containing the end token. Null and duplicate document ids are passed through, and other
    columns are ignored.
    """
    token_ids = encode_text(documents_df.sparkSession, vocabulary.encoder())
    tokenized_df = documents_df.select("doc_id", token_ids.alias("ids"))
    starts = sequence(lit(0), token_count("ids") - 1, lit(capacity))
    exploded_df = tokenized_df.select(
        "doc_id", posexplode(starts).alias("piece", "start"), "ids"
    )
    bytes_per_token = TOKEN_ID_DTYPE.itemsize
    piece_token_ids = expr(
        f"substring(ids, INT({bytes_per_token} * start) + 1, {bytes_per_token * capacity})"
    )
    length = token_count(piece_token_ids).alias("length")
    return exploded_df.select(
        "doc_id", "piece", "start", length, piece_token_ids.alias("ids")
    )


def pack_pieces(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset`, both zero-based and gapless, to (doc_id, piece, length) rows.

    Lengths must be between 1 and `capacity`. Pieces of equal length are assigned in order of a hash
    of `doc_id` and `piece`. Duplicate rows are placed separately, empty input returns no rows, and
    existing `sequence_id` and `offset` columns are overwritten.
    """
    sort_hash = xxhash64("doc_id", "piece").alias("draw")
    materialized_df, _ = written(
        pieces_df.select(col("length").cast("long"), sort_hash, row_struct())
    )
    # Safe to broadcast: the plan's size is a small multiple of `capacity`, for any number of pieces.
    placements_df = broadcast(
        pieces_df.sparkSession.createDataFrame(
            _plan_placements(_compute_length_histogram(materialized_df, capacity))
        )
    )
    joined_df = rank_by_hash(materialized_df, "length").join(placements_df, "length")
    packed_df = joined_df.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        "row",
        "first_sequence + (rank - first_rank) DIV abreast AS sequence_id",
        "first_offset + (rank - first_rank) % abreast * length AS offset",
    )
    return unpack_row_struct(packed_df, "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate each sequence's pieces into an unpadded (sequence_id, ids, doc_ids, offsets) row."""
    sorted_pieces = expr(
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def best_two_fit(histogram: np.ndarray) -> Iterator[tuple[Counter[int], int]]:
    """Yield each packing pattern and the number of consecutive sequences that use it.

    A pattern counts the pieces of each length in one sequence. `histogram[n]` is the number of
    pieces of length n, for n from 0 up to the capacity.
    """
    remaining = histogram.copy()
    while remaining.any():
        available = remaining.copy()
        pattern, free_space = _fill_greedily(available)
        shortest = min(pattern)
        pair = (
            _find_best_pair(available, free_space + shortest)
            if free_space and pattern.total() > 1
            else ()
        )
        replaced_length = shortest if sum(pair) > shortest else None
        if replaced_length:
            pattern = pattern - Counter([replaced_length]) + Counter(pair)
        # The pattern repeats while all its pieces, including any swapped out, remain available.
        repeats = min(
            (remaining[n] - (n == replaced_length)) // count
            for n, count in pattern.items()
        )
        for length, count in pattern.items():
            remaining[length] -= count * repeats
        yield pattern, int(repeats)


def _fill_greedily(available: np.ndarray) -> tuple[Counter[int], int]:
    """Remove the longest pieces that fit from `available`; return the pattern and its free space."""
    pattern = Counter()
    free_space = len(available) - 1
    while len(candidate_lengths := np.flatnonzero(available[: free_space + 1] > 0)):
        length = int(candidate_lengths[-1])
        pattern[length] = int(min(available[length], free_space // length))
        available[length] -= pattern[length]
        free_space -= length * pattern[length]
    return pattern, free_space


def _find_best_pair(available: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the lengths of the two available pieces that best fill `free_space`, or () if none.

    Ties go to the pair whose lengths are closest.
    """
    lengths = np.flatnonzero(available[:free_space] > 0)
    shorter = lengths[2 * lengths <= free_space][::-1]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, "right") - 1]
    pair_sums = np.where(
        (longer > shorter) | (available[shorter] > 1), shorter + longer, 0
    )
    if not pair_sums.any():
        return ()
    return int(shorter[pair_sums.argmax()]), int(longer[pair_sums.argmax()])


def _compute_length_histogram(pieces_df: DataFrame, capacity: int) -> np.ndarray:
    length = expr(f"IF(length BETWEEN 1 AND {capacity}, length, 0)")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces_df.groupBy(length).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces do not have a length from 1 to {capacity}."
        )
    return histogram


def _plan_placements(histogram: np.ndarray) -> pa.Table:
    """Build a lookup table from piece length and rank range to sequences and offsets.

    The `abreast` column is the number of pieces of that length in each sequence.
    """
    placements = []
    assigned_counts = Counter()
    sequence_id = 0
    for pattern, repeats in best_two_fit(histogram):
        offset = 0
        for length, pieces_per_sequence in sorted(pattern.items(), reverse=True):
            first_rank = assigned_counts[length]
            assigned_counts[length] += pieces_per_sequence * repeats
            placements.append(
                (
                    length,
                    first_rank,
                    assigned_counts[length],
                    sequence_id,
                    pieces_per_sequence,
                    offset,
                )
            )
            offset += pieces_per_sequence * length
        sequence_id += repeats
    columns = np.array(placements, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T
    return pa.table(dict(zip(_PLACEMENT_COLUMNS, columns)))
