"""Incrementally aggregate daily costs per group from the stream of usage records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import DecimalType

from rowfence.config import TableName
from rowfence.functions.ids import WORKSPACE_KEY
from rowfence.functions.times import truncate_to_day
from rowfence.operators.joins import Lookup
from rowfence.reports.costs import COST_SQL, PriceList
from rowfence.schemas import (
    BIGINT,
    BILLING_USAGE,
    DATE,
    TEXT,
    make_schema,
    subset_schema,
)
from rowfence.streaming.job import StreamJob
from rowfence.streaming.ledger import VersionedTable, checkpoint_with_days
from rowfence.streaming.standing import RefreshingCache, TableReader

DAILY_COSTS = make_schema(
    group_name=TEXT, usage_date=DATE, records=BIGINT, cost=DecimalType(38, 8)
)
_GROUP_DAY_KEYS = ["group_name", "usage_date"]


class GroupCostStream(StreamJob):
    """Attributes the full cost of each record to every group with a grant on its workspace.

    Each batch is pre-aggregated by workspace and day before the join to groups, then added to the
    stored totals for only the affected days, no matter how old a corrected day is. `tables` must
    provide `list_prices` in addition to the grant tables.
    """

    inputs = (
        subset_schema(
            BILLING_USAGE,
            "record_id",
            WORKSPACE_KEY,
            "sku_name",
            "usage_start_time",
            "usage_quantity",
        ),
    )

    def __init__(self, spark: SparkSession, target: TableName, tables: TableReader):
        super().__init__(spark, target)
        self._prices = RefreshingCache(tables, PriceList, "list_prices")
        self._payers = RefreshingCache.from_policy(
            tables, lambda policy: Lookup.of(policy.group_grants(TEXT))
        )
        self._totals = VersionedTable(
            spark, target, DAILY_COSTS, _GROUP_DAY_KEYS, "usage_date"
        )

    def prepare(self, usage: DataFrame) -> DataFrame:
        return usage.filter(f"{WORKSPACE_KEY} IS NOT NULL").drop("record_id")

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        workspace_costs = (
            self._prices.current()
            .priced(batch)
            .groupBy(
                WORKSPACE_KEY, truncate_to_day("usage_start_time").alias("usage_date")
            )
            .agg(expr("count(1) AS records"), expr(COST_SQL))
        )
        workspace_costs, days = checkpoint_with_days(workspace_costs, "usage_date")
        group_costs = self._payers.current().join(workspace_costs, WORKSPACE_KEY)
        increments = group_costs.selectExpr(*DAILY_COSTS.names, "true AS is_new")
        totals = (
            increments.union(
                self._totals.before(batch_id, days).selectExpr("*", "false")
            )
            .groupBy(*_GROUP_DAY_KEYS)
            .agg(
                expr("sum(records) AS records"),
                expr("sum(cost) AS cost"),
                expr("any(is_new) AS changed"),
            )
        )
        self._totals.revise(totals.filter("changed"), batch_id)

    def result(self) -> DataFrame:
        return self._totals.current()

    def compact(self) -> None:
        self._totals.compact()
