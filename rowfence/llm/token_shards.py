"""Storage for a tokenised corpus: one compressed file per shard, each holding a wavelet matrix.

    <folder>/shards/   Single-row Parquet files, see SHARD_SCHEMA; file names sort in corpus order
    <folder>/parts/    (part, part_start): corpus offset of each partition's first shard

Token ids are stored only as bit-planes. These can be decoded into full documents, and support token
access, counts and occurrence lookups without decoding. Spark writes the files, so any file system
it supports works, and failed or retried tasks leave no partial output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from rowfence.llm.arrays import (
    to_binary_array,
    flatten_binary,
    lengths_to_offsets,
    find_item_indices,
    iter_bounded_slices,
)
from rowfence.llm.rows import text_bytes
from rowfence.llm.tokenizing import (
    ENCODE_BATCH_BYTES,
    TOKEN_ID_DTYPE,
    Encoder,
    Vocabulary,
    broadcast_encoder,
)
from rowfence.llm.wavelet import WaveletMatrix
from rowfence.llm.workers import ship_library
from rowfence.operators.ranking import running_totals

SHARD_SCHEMA = (
    "part int, start_in_part long, n_tokens long, doc_ids array<long>, doc_lengths array<long>,"
    " planes binary, directory binary"
)

_TOKENS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class Shard:
    """The contents of one shard file: corpus offset, document ids and offsets, and token ids."""

    start: int
    doc_ids: pa.Array
    offsets: np.ndarray
    matrix: WaveletMatrix


@dataclass(frozen=True)
class TokenShards:
    """Reads and writes the shards in a folder. Positions are zero-based, corpus-wide token offsets."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        folder: str,
        vocabulary: Vocabulary,
        shard_tokens: int = 1 << 23,
    ) -> TokenShards:
        """Tokenise `documents` in ascending `doc_id` order and write the shards to a new folder.

        A shard ends with the document that brings it to `shard_tokens`, so documents are never
        split. Null or empty text encodes to just the EOS token. Null ids sort first, and duplicate
        ids are ordered by text hash. Other columns are ignored; empty input produces no shards.
        """
        text_df = documents.select(
            col("doc_id").cast("long"), text_bytes().alias("text")
        )
        sorted_df = text_df.repartitionByRange("doc_id")
        sorted_df = sorted_df.sortWithinPartitions("doc_id", xxhash64("text"))
        shards = cls(documents.sparkSession, folder)
        encoder = broadcast_encoder(shards.spark, vocabulary.encoder())
        (
            sorted_df.mapInArrow(
                partial(_build_shards, encoder, shard_tokens), SHARD_SCHEMA
            )
            .write.option("maxRecordsPerFile", 1)
            .option("parquet.enable.dictionary", False)
            .parquet(f"{folder}/shards", compression="zstd")
        )
        partition_sizes = (
            shards._files().groupBy("part").agg(expr("sum(n_tokens) AS n_tokens"))
        )
        partition_ends = running_totals(partition_sizes, ["part"], part_end="n_tokens")
        partition_starts = partition_ends.selectExpr(
            "part", "part_end - n_tokens AS part_start"
        )
        partition_starts.coalesce(1).write.parquet(f"{folder}/parts")
        return shards

    def documents(self) -> DataFrame:
        """Return (doc_id, start, ids) for every document."""
        return self._each_shard(_iter_documents, "doc_id long, start long, ids binary")

    def tokens_at(self, positions: Iterable[int]) -> DataFrame:
        """Return (position, token) for each distinct position, skipping any outside the corpus."""
        unique_positions = np.unique(np.fromiter(positions, np.int64))
        return self._each_shard(
            partial(_lookup_tokens, unique_positions), "position long, token long"
        )

    def count(self, tokens: Iterable[int]) -> DataFrame:
        """Return (token, occurrences) for each of the given tokens."""
        counts = self._each_shard(
            partial(_count_tokens, sorted(set(tokens))), "token long, n long"
        )
        return counts.groupBy("token").agg(expr("sum(n) AS occurrences"))

    def occurrences(self, tokens: Iterable[int]) -> DataFrame:
        """Return (token, position, doc_id) for every occurrence of the given tokens."""
        find_in_shard = partial(_find_occurrences, sorted(set(tokens)))
        return self._each_shard(find_in_shard, "token long, position long, doc_id long")

    def _files(self) -> DataFrame:
        return self.spark.read.schema(SHARD_SCHEMA).parquet(f"{self.folder}/shards")

    def _each_shard(
        self, read_shard: Callable[[Shard], Iterator[dict]], schema: str
    ) -> DataFrame:
        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_struct_array():
                    yield from map(pa.record_batch, read_shard(_deserialize_shard(row)))

        ship_library(self.spark)
        partition_starts = self.spark.read.schema("part int, part_start long").parquet(
            f"{self.folder}/parts"
        )
        # Small enough to broadcast: one row per write task.
        return (
            self._files()
            .join(broadcast(partition_starts), "part")
            .mapInArrow(read_partition, schema)
        )


def _build_shards(
    encoder: Broadcast[Encoder], shard_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoded_batches = (
        batch[row_slice].append_column("ids", encoder.value(batch["text"][row_slice]))
        for batch in batches
        for row_slice in iter_bounded_slices(
            flatten_binary(batch["text"])[1], ENCODE_BATCH_BYTES
        )
    )
    start = 0
    for doc_ids, lengths, token_ids in _iter_shard_contents(
        shard_tokens, encoded_batches
    ):
        matrix = WaveletMatrix.of(token_ids)
        yield pa.record_batch(
            {
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "start_in_part": [start],
                "n_tokens": [matrix.size],
                "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                "doc_lengths": [lengths],
                "planes": to_binary_array(
                    matrix.planes.ravel(), [0, matrix.planes.size]
                ),
                "directory": to_binary_array(
                    matrix.directory.ravel(), [0, matrix.directory.size]
                ),
            }
        )
        start += matrix.size


def _iter_shard_contents(
    shard_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document ids, document lengths and token ids of each shard."""
    buffer, remaining_capacity = [], shard_tokens

    def flush() -> tuple[pa.Array, np.ndarray, np.ndarray]:
        doc_ids, lengths, token_ids = zip(*buffer)
        buffer.clear()
        return (
            pa.concat_arrays(doc_ids),
            np.concatenate(lengths),
            np.concatenate(token_ids),
        )

    for batch in batches:
        while len(batch):
            data, offsets = flatten_binary(batch["ids"])
            offsets //= TOKEN_ID_DTYPE.itemsize
            doc_count = min(
                int(np.searchsorted(offsets, remaining_capacity)), len(batch)
            )
            token_ids = data.view(TOKEN_ID_DTYPE)[: offsets[doc_count]]
            downcast_ids = token_ids.astype(np.min_scalar_type(token_ids.max()))
            buffer.append(
                (
                    batch["doc_id"].take(np.arange(doc_count)),
                    np.diff(offsets)[:doc_count],
                    downcast_ids,
                )
            )
            batch = batch[doc_count:]
            remaining_capacity = remaining_capacity - len(token_ids)
            if remaining_capacity <= 0:
                yield flush()
                remaining_capacity = shard_tokens
    if buffer:
        yield flush()


def _deserialize_shard(row: pa.StructScalar) -> Shard:
    return Shard(
        row["part_start"].as_py() + row["start_in_part"].as_py(),
        row["doc_ids"].values,
        lengths_to_offsets(row["doc_lengths"].values.to_numpy()),
        WaveletMatrix.from_buffers(
            row["n_tokens"].as_py(),
            row["planes"].as_buffer(),
            row["directory"].as_buffer(),
        ),
    )


def _iter_documents(shard: Shard) -> Iterator[dict]:
    token_ids = shard.matrix.decode()
    for doc_slice in iter_bounded_slices(shard.offsets, _TOKENS_PER_BATCH):
        offsets = shard.offsets[doc_slice.start : doc_slice.stop + 1]
        yield {
            "doc_id": shard.doc_ids[doc_slice],
            "start": shard.start + offsets[:-1],
            "ids": to_binary_array(
                token_ids[offsets[0] : offsets[-1]].astype(TOKEN_ID_DTYPE),
                offsets - offsets[0],
            ),
        }


def _lookup_tokens(positions: np.ndarray, shard: Shard) -> Iterator[dict]:
    start, stop = np.searchsorted(
        positions, [shard.start, shard.start + shard.matrix.size]
    )
    positions_in_shard = positions[start:stop]
    yield {
        "position": positions_in_shard,
        "token": shard.matrix.access(positions_in_shard - shard.start),
    }


def _count_tokens(tokens: list[int], shard: Shard) -> Iterator[dict]:
    counts = np.fromiter(map(shard.matrix.rank, tokens), np.int64)
    yield {"token": np.array(tokens, np.int64), "n": counts}


def _find_occurrences(tokens: list[int], shard: Shard) -> Iterator[dict]:
    for token in tokens:
        count = shard.matrix.rank(token)
        for batch_start in range(0, count, _TOKENS_PER_BATCH):
            local_positions = shard.matrix.select(
                token,
                np.arange(batch_start, min(batch_start + _TOKENS_PER_BATCH, count)),
            )
            yield {
                "token": np.full(len(local_positions), token),
                "position": shard.start + local_positions,
                "doc_id": shard.doc_ids.take(
                    find_item_indices(shard.offsets, local_positions)
                ),
            }
