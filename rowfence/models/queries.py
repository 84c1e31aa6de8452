"""Entry points that train and apply the models on a directory of tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rowfence.models.denials import predict_denials
from rowfence.models.habits import score_days
from rowfence.models.roles import mine_roles
from rowfence.models.suggestions import mark_granted, suggest_grants
from rowfence.models.trends import fit_usage_trends
from rowfence.sources.assignments import entries
from rowfence.sources.dataset import READER, Dataset


def predict_denied_requests(
    spark: SparkSession, data_dir: str, train_before: datetime = datetime(2025, 3, 1)
) -> DataFrame:
    """Predict the denial probability of each request at or after `train_before`."""
    dataset = Dataset(spark, data_dir)
    return predict_denials(dataset["audit_log"], dataset.policy(), train_before)


def recommend_workspace_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five identities per workspace from the stored mapping; flag those granted later."""
    dataset = Dataset(spark, data_dir)
    return mark_granted(
        suggest_grants(dataset["identity_mapping"]),
        entries(dataset["assignment_responses"]),
    )


def forecast_restricted_usage(
    spark: SparkSession, data_dir: str, reader: str = READER
) -> DataFrame:
    """Forecast the next 30 days of usage per SKU in each workspace visible to `reader`."""
    return fit_usage_trends(Dataset(spark, data_dir).seen_by(reader, "billing_usage"))


def mine_access_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine overlapping roles that cover 95% of (reader, workspace) pairs without adding access."""
    return mine_roles(Dataset(spark, data_dir).policy())


def score_unusual_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each actor's days by their deviation from its own and its groups' activity profiles."""
    dataset = Dataset(spark, data_dir)
    return score_days(dataset["audit_log"], dataset.policy())
