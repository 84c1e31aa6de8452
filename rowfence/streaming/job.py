"""The base class for streaming jobs, and a helper to replay historical data through a job."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rowfence.config import TableName
from rowfence.session import run_concurrently, new_scratch_dir
from rowfence.tables import get_sibling_folder


class StreamJob(ABC):
    """Keeps the `target` table up to date from one or more streams.

    Spark may reprocess the last batch on restart, so `absorb` must be idempotent even after a
    partial run. The checkpoint is stored next to the table, as neither is usable without the other.
    """

    # The required schema of each input stream. The first column is the arrival sequence number.
    inputs: tuple[StructType, ...]

    def __init__(self, spark: SparkSession, target: TableName):
        self.spark = spark
        self.target = target

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's stateless transformations, which Spark pushes down to the sources."""

    @abstractmethod
    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of the prepared stream to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current stored output."""

    @abstractmethod
    def compact(self) -> None:
        """Compact the small files written by micro-batches and drop superseded row versions.

        Call this periodically while the stream is stopped. It does not change the result.
        """

    def needed_columns(self, inputs: Sequence[DataFrame]) -> list[DataFrame]:
        return [
            df.select(schema.names)
            for df, schema in zip(inputs, self.inputs, strict=True)
        ]

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Run from the checkpoint at interval `every` (e.g. '5 minutes'), or else until caught up."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*self.needed_columns(streams))
            .writeStream.foreachBatch(self.absorb)
            .option(
                "checkpointLocation",
                get_sibling_folder(self.spark, self.target, "checkpoint"),
            )
            .trigger(**trigger)
            .start()
        )

    def follow(
        self, *input_dirs: str, every: str | None = None, **options: str
    ) -> StreamingQuery:
        """Start the job on Parquet file streams, with one directory per input.

        `options` are passed to the file source; use `maxBytesPerTrigger` to split up a backlog.
        """
        streams = [
            self.spark.readStream.schema(schema).options(**options).parquet(path)
            for path, schema in zip(input_dirs, self.inputs, strict=True)
        ]
        return self.start(*streams, every=every)


def replay(job: StreamJob, *tables: DataFrame, deliveries: int = 3) -> DataFrame:
    """Replay stored tables through a new job in arrival order and return its result.

    Data is split into `deliveries` batches. The job stops after each and resumes from checkpoint.
    """
    input_dirs = [new_scratch_dir(job.spark, "inbox") for _ in tables]
    splits = [_split_by_range(df, deliveries) for df in job.needed_columns(tables)]
    for batch_dfs in zip(*splits):
        writes = [
            partial(df.write.parquet, path, "append")
            for df, path in zip(batch_dfs, input_dirs)
        ]
        run_concurrently(job.spark, *writes)
        job.follow(*input_dirs).awaitTermination()
    return job.result()


def _split_by_range(df: DataFrame, num_splits: int) -> Sequence[DataFrame]:
    """Split `df` into consecutive, equal-width ranges of its first column."""
    column = df.columns[0]
    low, high = df.selectExpr(f"min({column})", f"max({column})").fillna(0).first()
    bounds = [low + (high + 1 - low) * i // num_splits for i in range(num_splits + 1)]
    return [
        df.filter(f"{column} BETWEEN {start} AND {end - 1}")
        for start, end in pairwise(bounds)
    ]
