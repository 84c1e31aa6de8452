"""Usage and list-price cost reports by workspace, paying group and run-as identity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, lead, least, row_number

from rowfence.access.policy import AccessPolicy, count_rows_per_workspace
from rowfence.functions.ids import WORKSPACE_KEY
from rowfence.functions.times import truncate_to_month
from rowfence.operators.joins import Lookup
from rowfence.operators.materialize import checkpointed
from rowfence.operators.ranking import top_per_key
from rowfence.schemas import TEXT

COST_SQL = "coalesce(sum(usage_quantity * unit_price), 0) AS cost"


class PriceList:
    """Price history per product. A price is effective until it ends or a later one starts."""

    def __init__(self, list_prices: DataFrame):
        self._periods = Lookup.of(_fill_price_gaps(list_prices))

    def priced(self, usage: DataFrame) -> DataFrame:
        """Add the `unit_price` at each record's `usage_start_time`; null if there was none."""
        is_effective = """(starts IS NULL OR starts <= usage_start_time)
                     AND (ends <= usage_start_time) IS NOT TRUE"""
        return (
            self._periods.join(usage, "sku_name", "left")
            .filter(is_effective)
            .drop("starts", "ends")
        )


def _fill_price_gaps(list_prices: DataFrame) -> DataFrame:
    """Return non-overlapping (sku_name, starts, ends, unit_price) periods covering all time.

    Gaps are filled with null-price periods. Usage can then be joined on product alone, which lets
    the join split a skewed product key.
    """
    window = Window.partitionBy("sku_name").orderBy("price_start_time")
    next_start = lead("price_start_time").over(window)
    clamped_end = expr(
        "IF(price_end_time < price_start_time, price_start_time, price_end_time)"
    )
    prices = list_prices.withColumns(
        {
            "is_first": row_number().over(window) == 1,
            "following": next_start,
            "until": least(clamped_end, next_start),
        }
    )
    periods_sql = """stack(3, is_first,          NULL,             price_start_time, NULL,
                          true,              price_start_time, until,            unit_price,
                          until IS NOT NULL, until,            following,        NULL)
                 AS (is_period, starts, ends, unit_price)"""
    return (
        prices.selectExpr("sku_name", periods_sql).filter("is_period").drop("is_period")
    )


def monthly_costs(usage: DataFrame, prices: PriceList) -> DataFrame:
    """Sum quantity and cost per workspace, month and product from a restricted usage view."""
    month = truncate_to_month("usage_start_time").alias("usage_month")
    return (
        prices.priced(usage)
        .groupBy(WORKSPACE_KEY, "workspace_name", month, "sku_name")
        .agg(
            expr("sum(usage_quantity) AS quantity"),
            expr(COST_SQL),
            expr("count_if(unit_price IS NULL) AS unpriced_records"),
        )
    )


def chargeback(usage: DataFrame, prices: PriceList, policy: AccessPolicy) -> DataFrame:
    """Return monthly cost per group, splitting each workspace's cost equally among its groups.

    Cost with no entitled group goes to a null `group_name`, so a month's rows add up to its total
    cost. Shares are summed as decimals, so the result does not depend on row order.
    """
    payers, _ = checkpointed(policy.group_grants(TEXT))
    workspace_costs = (
        prices.priced(usage)
        .filter("unit_price IS NOT NULL")
        .groupBy(
            WORKSPACE_KEY, truncate_to_month("usage_start_time").alias("usage_month")
        )
        .agg(expr(COST_SQL))
    )
    share_sql = "CAST(cost AS DECIMAL(38, 16)) / coalesce(payers, 1) AS share"
    with_payer_counts = workspace_costs.join(
        count_rows_per_workspace(payers, "payers"), WORKSPACE_KEY, "left"
    )
    shares = Lookup.of(
        with_payer_counts.selectExpr(WORKSPACE_KEY, "usage_month", "payers", share_sql)
    )
    unallocated = shares.rows.filter("payers IS NULL")
    return (
        shares.join(payers, WORKSPACE_KEY)
        .unionByName(unallocated, allowMissingColumns=True)
        .groupBy("group_name", "usage_month")
        .agg(expr("DOUBLE(sum(share)) AS cost"))
    )


def top_consumers(usage: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` identities by usage per workspace and product, breaking ties by name."""
    grouped_usage = usage.filter("run_as IS NOT NULL").groupBy(
        WORKSPACE_KEY, "sku_name", "run_as"
    )
    totals = grouped_usage.agg(expr("sum(usage_quantity) AS quantity"))
    ranked = top_per_key(
        totals, [WORKSPACE_KEY, "sku_name"], [desc("quantity"), "run_as"], top_n
    )
    return ranked.select(WORKSPACE_KEY, "sku_name", "place", "run_as", "quantity")
