"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py TABLES OUTPUT

TABLES is a directory containing `documents.parquet` and `labels.parquet`. Each stage takes the
session, the previous stage's output, and that directory. Stage outputs are written to shared
storage and read back, so losing an executor does not trigger recomputation of earlier stages.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from rowfence.llm.exact_dedup import drop_exact_duplicates
from rowfence.llm.importance import filter_resampled
from rowfence.llm.packing import pack_documents
from rowfence.llm.queries import SEQUENCE_TOKENS, packing_vocabulary, read_table
from rowfence.llm.simhash import drop_near_duplicates
from rowfence.llm.suffix_dedup import remove_repeated_passages
from rowfence.operators.materialize import LoopState
from rowfence.session import build_session

log = logging.getLogger("rowfence.corpus")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Each task holds several off-heap copies of a text batch; Spark's default batch size is 64 MiB.
ARROW_BATCH_BYTES = 4 << 20


def in_small_batches(stage: Stage) -> Stage:
    """Decorate a stage to lower the session's Arrow batch size for Python workers."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES)
        return stage(spark, docs, data_dir)

    return wrapper


@in_small_batches
def select_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Select documents by importance resampling, targeting those labelled as high quality."""
    return filter_resampled(docs, read_table(spark, data_dir, "labels"))


@in_small_batches
def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return drop_exact_duplicates(docs)


@in_small_batches
def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document per cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


@in_small_batches
def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document, and recompute `n_chars` if present."""
    trimmed = remove_repeated_passages(docs)
    if "n_chars" not in trimmed.columns:
        return trimmed
    return trimmed.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


@in_small_batches
def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents, returning the token ids, checksum, sequence and offset of each chunk."""
    packed = pack_documents(docs, packing_vocabulary(), SEQUENCE_TOKENS)
    return packed.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", select_quality),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `data_dir` and return the packed chunks."""
    df = read_table(spark, data_dir, "documents")
    state = LoopState(spark)
    for name, stage in STAGES:
        df, metrics = state.advance(stage(spark, df, data_dir))
        log.info("%s left %d rows.", name, metrics["count"])
    return df


def main() -> None:
    parser = ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the packed pieces")
    options = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    run(build_session(), options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()
