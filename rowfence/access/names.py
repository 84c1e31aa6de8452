"""Resolve current workspace names from a registry that may contain multiple rows per id."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType

from rowfence.functions.ids import key_from_number_sql
from rowfence.schemas import BIGINT

NAME_COLUMN = "workspace_name"
COLLISION_PREFIX = "tenant_"

# Selects the latest registry row, breaking ties by greatest name. Nulls sort lowest in both fields.
LATEST_ROW_SQL = "max(struct(creation_time, workspace_name))"


def get_latest_registrations(registry: DataFrame) -> DataFrame:
    """Return the name and creation time of each workspace's latest row, plus its row count."""
    return (
        registry.filter("workspace_id IS NOT NULL")
        .groupBy("workspace_id")
        .agg(expr(f"{LATEST_ROW_SQL} AS newest"), expr("count(1) AS registry_rows"))
        .select(
            "workspace_id",
            "newest.workspace_name",
            "newest.creation_time",
            "registry_rows",
        )
    )


def get_current_names(registry: DataFrame, key_type: DataType = BIGINT) -> DataFrame:
    """Return (workspace_id, workspace_name), with ids comparable to a join key of `key_type`."""
    key_expr = f"{key_from_number_sql(key_type)} AS workspace_id"
    return get_latest_registrations(registry).selectExpr(key_expr, NAME_COLUMN)


def resolve_name_column(source_columns: Iterable[str]) -> str:
    """Return an alias for the workspace name column that does not collide with a source column."""
    existing_columns = {column.lower() for column in source_columns}
    name = NAME_COLUMN
    while name in existing_columns:
        name = COLLISION_PREFIX + name
    return name
