"""Column functions for byte-level BPE encoding and decoding using a token rank file."""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

from rowfence.llm.arrays import (
    to_binary_array,
    flatten_binary,
    lengths_to_offsets,
    iter_text_slices,
)
from rowfence.llm.merge_tree import NO_TOKEN, PairRanks, merge_pieces
from rowfence.llm.rows import text_bytes, unpack_row_struct, row_struct
from rowfence.llm.tokenizing import (
    ENCODE_BATCH_BYTES,
    TOKEN_ID_DTYPE,
    Encoder,
    WordCache,
    encode_text,
    broadcast_encoder,
)
from rowfence.llm.workers import ship_library

# Pre-tokenization pattern used by GPT-2-style vocabularies to split text before merging.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class ByteBpe:
    """BPE tokenizer with a rank for every byte and merged token, and a pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = WORD_PATTERN

    @classmethod
    def load(cls, path: str, pattern: str = WORD_PATTERN) -> ByteBpe:
        """Load a vocabulary from a file of `<Base64 token> <rank>` lines."""
        lines = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls({b64decode(token): int(rank) for token, _, rank in lines}, pattern)

    def encode(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Encode text as token IDs without truncation. Null and empty texts produce no tokens.

        Each pattern match is encoded independently. A match in the vocabulary becomes one token;
        otherwise the lowest-ranked pair is merged repeatedly, with ties going to the leftmost.
        """
        return encode_text(spark, self._encoder(), text)

    def decode(self, spark: SparkSession, ids: Column | str = "ids") -> Column:
        """Decode token IDs to bytes (empty for null). Out-of-vocabulary IDs raise an error."""
        tokens_bc = self._shared_tokens(spark)

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                _decode_tokens(tokens_bc.value, batch)
                for batch in iter_text_slices(batches)
            )

        return arrow_udf(decode, "binary")(coalesce(ids, lit(b"")))

    def round_trip(self, documents: DataFrame) -> DataFrame:
        """Add an `ids` column encoding `text` and a `decoded` column decoding those IDs to bytes.

        Unlike chaining `encode` and `decode`, this uses one Python worker per task. Duplicate rows
        are preserved, and existing `ids` and `decoded` columns are replaced.
        """
        spark = documents.sparkSession
        encoder_bc = broadcast_encoder(spark, self._encoder())
        tokens_bc = self._shared_tokens(spark)

        def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in map(
                encoder_bc.value, iter_text_slices(batches, ENCODE_BATCH_BYTES)
            ):
                decoded = _decode_tokens(tokens_bc.value, ids)
                yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        round_trip_col = arrow_udf(encode_and_decode, "ids binary, decoded binary")(
            text_bytes()
        )
        rows = documents.select(row_struct(), round_trip_col.alias("trip"))
        return unpack_row_struct(rows.select("row", "trip.*"), "ids", "decoded")

    def _encoder(self) -> Encoder:
        encoder = _PieceEncoder(self)
        return WordCache(encoder) if self.pattern == WORD_PATTERN else encoder

    def _shared_tokens(self, spark: SparkSession) -> Broadcast[pa.Array]:
        """Broadcast an array of token bytes indexed by ID, with nulls for unused ranks."""
        ship_library(spark)
        id_to_token = {rank: token for token, rank in self.ranks.items()}
        tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        return spark.sparkContext.broadcast(tokens)


def _decode_tokens(tokens: pa.Array, ids: pa.Array) -> pa.Array:
    data, offsets = flatten_binary(ids)
    pieces = tokens.take(data.view(TOKEN_ID_DTYPE))
    if pieces.null_count:
        raise IndexError(f"{pieces.null_count} ids are not in the vocabulary.")
    text, text_offsets = flatten_binary(pieces)
    return to_binary_array(text, text_offsets[offsets // TOKEN_ID_DTYPE.itemsize])


class _PieceEncoder:
    """Encoder that pre-tokenizes texts and applies BPE merges once per distinct piece."""

    def __init__(self, vocabulary: ByteBpe):
        self._vocabulary = vocabulary

    @cached_property
    def _pair_ranks(self) -> PairRanks:
        return PairRanks(self._vocabulary.ranks)

    @cached_property
    def _whole_tokens(self) -> tuple[pa.Array, pa.Array]:
        ranks = self._vocabulary.ranks
        ids = to_binary_array(
            np.fromiter(ranks.values(), TOKEN_ID_DTYPE), np.arange(len(ranks) + 1)
        )
        return pa.array(list(ranks), pa.binary()), ids

    def __call__(self, texts: pa.Array) -> pa.Array:
        pre_tokenize = regex.compile(self._vocabulary.pattern).findall
        all_matches, counts = [], []
        for text in texts.to_numpy(zero_copy_only=False):
            matches = pre_tokenize(text.decode("utf-8", "surrogateescape"))
            all_matches += matches
            counts.append(len(matches))
        piece_bytes = [
            piece.encode("utf-8", "surrogateescape") for piece in all_matches
        ]
        pieces = pa.array(piece_bytes, pa.binary()).dictionary_encode()
        ids, offsets = flatten_binary(
            self._encode_pieces(pieces.dictionary).take(pieces.indices)
        )
        return to_binary_array(ids, offsets[lengths_to_offsets(counts)])

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        tokens, token_ids = self._whole_tokens
        lookup_indices = pc.index_in(pieces, tokens).fill_null(-1).to_numpy().copy()
        unmatched = np.flatnonzero(lookup_indices < 0)
        lookup_indices[unmatched] = len(tokens) + np.arange(len(unmatched))
        data, offsets = flatten_binary(pieces.take(unmatched))
        merged = merge_pieces(data, offsets, self._pair_ranks)
        is_token = merged != NO_TOKEN
        merged_ids = to_binary_array(
            merged[is_token].astype(TOKEN_ID_DTYPE),
            lengths_to_offsets(is_token)[offsets],
        )
        return pa.concat_arrays([token_ids, merged_ids]).take(lookup_indices)
