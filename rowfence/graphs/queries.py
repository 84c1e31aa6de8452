"""Entry points that run the graph queries on a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowfence.access.names import get_current_names
from rowfence.access.policy import count_rows_per_workspace
from rowfence.functions.ids import WORKSPACE_KEY
from rowfence.graphs.groups import (
    flatten_groups,
    find_group_cycles,
    resolve_nested_grants,
)
from rowfence.graphs.spread import find_admin_components, count_downstream_tables
from rowfence.sources.dataset import READER, Dataset


def nested_group_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested groups so that membership can be checked with a single lookup."""
    return flatten_groups(Dataset(spark, data_dir)["group_members"])


def nested_group_restricted_view(
    spark: SparkSession, data_dir: str, reader: str = READER
) -> DataFrame:
    """Count events per workspace visible to `reader` through nested groups, with the grant depth."""
    dataset = Dataset(spark, data_dir)
    return (
        resolve_nested_grants(dataset.policy(), reader)
        .join(
            count_rows_per_workspace(dataset["audit_log"], "event_rows"), WORKSPACE_KEY
        )
        .join(get_current_names(dataset["workspaces_detail"]), WORKSPACE_KEY, "left")
        .select(WORKSPACE_KEY, "workspace_name", "depth", "event_rows")
    )


def group_membership_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups that are part of a direct or indirect membership cycle."""
    return find_group_cycles(Dataset(spark, data_dir)["group_members"])


def shared_admin_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of workspaces linked by shared administrators."""
    return find_admin_components(Dataset(spark, data_dir)["identity_mapping"])


def restricted_lineage_reach(
    spark: SparkSession, data_dir: str, reader: str = READER
) -> DataFrame:
    """Count the tables downstream of each table, using only the lineage visible to `reader`."""
    return count_downstream_tables(
        Dataset(spark, data_dir).seen_by(reader, "table_lineage")
    )
