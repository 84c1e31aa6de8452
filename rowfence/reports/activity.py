"""Reports on a business unit's workspace activity and on consumers hidden from its lineage view."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from rowfence.functions.ids import WORKSPACE_KEY
from rowfence.functions.times import truncate_to_day
from rowfence.operators.joins import join_lookup
from rowfence.operators.materialize import checkpointed
from rowfence.operators.timelines import trailing_counts
from rowfence.schemas import STATUS_LOGIN_FAILED


def daily_overview(audit_log: DataFrame, usage: DataFrame) -> DataFrame:
    """Count events, actors, usage records and products per workspace id (as a string) and day."""
    daily_events = audit_log.groupBy(
        WORKSPACE_KEY, truncate_to_day("event_time").alias("activity_date")
    ).agg(
        expr("count(DISTINCT event_id) AS events"),
        expr("count(DISTINCT actor_name) AS actors"),
    )
    daily_usage = usage.groupBy(
        WORKSPACE_KEY, truncate_to_day("usage_start_time").alias("activity_date")
    ).agg(
        expr("count(1) AS usage_records"), expr("count(DISTINCT sku_name) AS products")
    )
    normalized_events = daily_events.withColumn(
        WORKSPACE_KEY, col(WORKSPACE_KEY).cast("string")
    )
    return normalized_events.join(
        daily_usage, [WORKSPACE_KEY, "activity_date"], "full"
    ).fillna(0)


def login_failure_bursts(
    audit_log: DataFrame,
    lookback: timedelta = timedelta(minutes=10),
    min_failures: int = 5,
) -> DataFrame:
    """Return failed logins whose actor has at least `min_failures` in the trailing `lookback`."""
    is_failed_login = f"action_name = 'login' AND status_code = {STATUS_LOGIN_FAILED} AND actor_name IS NOT NULL"
    columns = ["event_id", WORKSPACE_KEY, "actor_name", "event_time"]
    failures, _ = checkpointed(
        audit_log.filter(is_failed_login).select(*columns).distinct()
    )
    counts = trailing_counts(failures, ["actor_name"], "event_time", lookback)
    bursts = join_lookup(
        failures,
        counts.filter(f"recent >= {min_failures}"),
        ["actor_name", "event_time"],
    )
    return bursts.selectExpr(*columns, "recent AS recent_failures")


def find_hidden_consumers(
    lineage: DataFrame, visible_workspaces: DataFrame
) -> DataFrame:
    """Return tables written in `visible_workspaces` that are also read from other workspaces."""
    flagged = join_lookup(
        lineage,
        visible_workspaces.selectExpr(WORKSPACE_KEY, "true AS seen"),
        WORKSPACE_KEY,
        "left",
    )
    table_accesses = flagged.selectExpr(
        WORKSPACE_KEY,
        "event_time",
        "seen IS NULL AS hidden",
        """stack(2, source_table, true, IF(seen, target_table, NULL), false)
           AS (table_name, is_read)""",
    )
    return (
        table_accesses.filter("table_name IS NOT NULL")
        .groupBy("table_name")
        .agg(
            expr("count_if(hidden) AS hidden_reads"),
            expr("count_if(is_read AND NOT hidden) AS visible_reads"),
            expr(
                f"count(DISTINCT IF(hidden, {WORKSPACE_KEY}, NULL)) AS hidden_workspaces"
            ),
            expr("max(IF(hidden, event_time, NULL)) AS last_hidden_read"),
            expr("any(NOT is_read) AS is_own"),
        )
        .filter("is_own AND hidden_reads > 0")
        .drop("is_own")
    )
