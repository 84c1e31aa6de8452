import math
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowfence.llm import queries
from rowfence.llm.packing import (
    assemble_sequences,
    best_two_fit,
    pack_documents,
    pack_pieces,
)
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    read_sample_rows,
    with_internal_columns,
)
from tests.llm.plain import pack_best_two_fit, ids_to_bytes, encode_with_library


def get_planned_bins(lengths, capacity):
    plan = best_two_fit(np.bincount(np.array(lengths, int), minlength=capacity + 1))
    return [
        sorted(pattern.elements()) for pattern, repeats in plan for _ in range(repeats)
    ]


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        token_ids = [*encode_with_library("word_bpe_49k.json", text), 0]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_tokens), ids_to_bytes(
                piece_tokens
            )


def validate_and_count_sequences(packed_df, capacity):
    """Assert that sequences are contiguous and within capacity, then return their count."""
    pieces_pdf = (
        packed_df.select("sequence_id", "offset", "length")
        .toPandas()
        .sort_values("offset")
    )
    end_offsets = pieces_pdf.groupby("sequence_id").length.cumsum()
    assert (end_offsets - pieces_pdf.length == pieces_pdf.offset).all() and (
        end_offsets <= capacity
    ).all()
    return pieces_pdf.sequence_id.nunique()


def test_replaces_shortest_piece_with_better_fitting_pair():
    assert get_planned_bins([5, 4, 4, 3, 2, 2], 10) == [[2, 3, 5], [2, 4, 4]]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.tuples(st.integers(1, 30), st.integers(1, 9)), max_size=9))
def test_histogram_plan_matches_sequential_packing(counts):
    lengths = [length for length, count in counts for _ in range(count)]
    assert get_planned_bins(lengths, 30) == pack_best_two_fit(lengths, 30)


def test_packs_sample_documents_near_optimally(spark, sample_dir):
    packed_df = queries.packed_sequences(spark, sample_dir)
    pieces_with_tokens = expected_pieces(read_sample_rows(sample_dir), 2048)
    pieces = [
        (*metadata, crc32(token_ids)) for *metadata, token_ids in pieces_with_tokens
    ]
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), pieces)
    min_sequences = math.ceil(sum(piece[3] for piece in pieces) / 2048)
    assert validate_and_count_sequences(packed_df, 2048) <= 1.01 * min_sequences


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_sequences_contain_pieces_at_assigned_offsets(spark, rows):
    packed_df = pack_documents(documents(spark, rows), queries.packing_vocabulary(), 64)
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"), list(expected_pieces(rows, 64))
    )
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert sorted(sequences) == list(range(validate_and_count_sequences(packed_df, 64)))
    for piece in packed_df.collect():
        assert sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)


def test_packs_skewed_lengths_and_rejects_oversized_pieces(spark):
    pieces_df = with_internal_columns(
        spark.range(9000).selectExpr("id AS doc_id", "0 AS piece")
    )
    pieces_df = pieces_df.drop("length").selectExpr(
        "*", "IF(doc_id % 3 = 0, 4, 3) AS length"
    )
    assert validate_and_count_sequences(pack_pieces(pieces_df, 10), 10) == 3000
    with pytest.raises(ValueError, match="3000 pieces"):
        pack_pieces(pieces_df, 3)
