"""Build monthly usage statements for every group in a single pass over the usage records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowfence.access.names import get_current_names
from rowfence.access.policy import AccessPolicy
from rowfence.config import TableName
from rowfence.functions.ids import WORKSPACE_KEY
from rowfence.functions.times import truncate_to_month
from rowfence.operators.joins import join_lookup
from rowfence.schemas import TEXT
from rowfence.tables import PartitionedTable

_MONTH_COLUMN = "usage_month"


def group_statements(
    usage: DataFrame, policy: AccessPolicy, registry: DataFrame
) -> DataFrame:
    """Return the record count and total quantity per group, granted workspace, month and SKU.

    Usage is aggregated before the join to grants, so a shared workspace is read only once.
    """
    monthly_usage = usage.groupBy(
        WORKSPACE_KEY,
        truncate_to_month("usage_start_time").alias(_MONTH_COLUMN),
        "sku_name",
    ).agg(expr("count(1) AS records"), expr("sum(usage_quantity) AS quantity"))
    usage_with_names = monthly_usage.join(
        get_current_names(registry, TEXT), WORKSPACE_KEY, "left"
    )
    return join_lookup(
        policy.group_grants(TEXT), usage_with_names, WORKSPACE_KEY
    ).select(
        "group_name",
        WORKSPACE_KEY,
        "workspace_name",
        _MONTH_COLUMN,
        "sku_name",
        "records",
        "quantity",
    )


def export_statements(statements: DataFrame, table_name: TableName) -> DataFrame:
    """Overwrite a month-partitioned table with `statements` and read it back.

    All partitions are replaced, so no rows remain for revoked grants. The data is staged first, so
    an interrupted write leaves each partition with either its old or its new statements.
    """
    output_df = statements.select(
        *[c for c in statements.columns if c != _MONTH_COLUMN], _MONTH_COLUMN
    )
    table = PartitionedTable(
        statements.sparkSession, table_name, output_df.schema.toNullable()
    )
    table.replace(output_df.hint("rebalance", _MONTH_COLUMN))
    table.discard_replaced()
    return table.read().select(*statements.columns)
