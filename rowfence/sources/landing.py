"""Read and write account service responses as JSON Lines files, partitioned by poll."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_polls(df: DataFrame, path: str) -> None:
    """Append listing lines or responses to `polled_at=<time>` partitions, omitting null fields."""
    df.write.partitionBy("polled_at").json(path, mode="append", ignoreNullFields=True)


def read_polls(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all polls under `path` in one scan; filtering on `polled_at` prunes partitions.

    Missing keys become null; extra keys and empty files are ignored. A malformed line fails the
    scan, because skipping it would revoke access for the identities it contains.
    """
    return spark.read.json(path, schema=schema, mode="FAILFAST")
