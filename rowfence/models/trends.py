"""Fit linear trends to daily usage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowfence.functions.ids import WORKSPACE_KEY
from rowfence.operators.materialize import checkpointed


def fit_usage_trends(usage: DataFrame, horizon_days: int = 30) -> DataFrame:
    """Return the least-squares `daily_slope` and forecast usage for each workspace and SKU.

    All series span the same date range, from the first record to the last, with missing days
    treated as 0. Those days add nothing to the two sums that determine the fit, so no gap filling
    is needed. The sums are exact decimals, and negative forecasts are clipped to 0.
    """
    with_day = usage.withColumn(
        "day", expr("unix_date(CAST(usage_start_time AS DATE))")
    )
    series, period = checkpointed(
        with_day.groupBy(WORKSPACE_KEY, "sku_name").agg(
            expr("sum(usage_quantity) AS total"),
            expr("sum(usage_quantity * day) AS moment"),
            expr("min(day) AS first_day"),
            expr("max(day) AS last_day"),
        ),
        first_day="coalesce(min(first_day), 0)",
        last_day="coalesce(max(last_day), 0)",
    )
    num_days = period["last_day"] - period["first_day"] + 1
    twice_covariation = (
        f"DOUBLE(2 * moment - {period['first_day'] + period['last_day']} * total)"
    )
    slope = (
        f"6 * {twice_covariation} / {num_days * (num_days**2 - 1)}D"
        if num_days > 1
        else "0D"
    )
    forecast_mean = (
        f"DOUBLE(total) / {num_days} + daily_slope * {(num_days + horizon_days) / 2}D"
    )
    return series.withColumn("daily_slope", expr(slope)).selectExpr(
        WORKSPACE_KEY,
        "sku_name",
        "daily_slope",
        f"greatest({horizon_days} * ({forecast_mean}), 0D) AS next_{horizon_days}_days",
    )
