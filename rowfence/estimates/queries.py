"""Entry points that run the approximate queries on a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowfence.access.policy import grant_rows
from rowfence.estimates.similarity import find_similar_workspaces
from rowfence.estimates.summaries import (
    estimate_exposed_actors,
    find_heavy_hitters,
    estimate_latency_quantiles,
)
from rowfence.sources.dataset import READER, Dataset


def approx_actors_exposed_per_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct actors whose activity each granted identity can see."""
    dataset = Dataset(spark, data_dir)
    grants = grant_rows(dataset["identity_mapping"], dataset["custom_mapping"])
    return estimate_exposed_actors(dataset["audit_log"], grants)


def approx_restricted_latency(
    spark: SparkSession, data_dir: str, reader: str = READER
) -> DataFrame:
    """Estimate median and tail request latency in the workspaces visible to `reader`."""
    return estimate_latency_quantiles(
        Dataset(spark, data_dir).seen_by(reader, "audit_log")
    )


def approx_restricted_heavy_actors(
    spark: SparkSession, data_dir: str, reader: str = READER
) -> DataFrame:
    """Find actors that account for at least 0.5% of the requests visible to `reader`."""
    return find_heavy_hitters(Dataset(spark, data_dir).seen_by(reader, "audit_log"))


def approx_similar_workspaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find workspace pairs that have similar sets of granted identities and could share a group."""
    dataset = Dataset(spark, data_dir)
    return find_similar_workspaces(
        grant_rows(dataset["identity_mapping"], dataset["custom_mapping"])
    )
