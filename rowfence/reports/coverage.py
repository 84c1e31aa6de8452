"""Grant coverage reports: ungranted workspaces, activity without a grant and idle grants."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lit, rank, row_number

from rowfence.access.policy import AccessPolicy, grant_rows
from rowfence.access.probe import ACTIVITY, GrantLookup
from rowfence.functions.ids import WORKSPACE_KEY, key_from_number_sql
from rowfence.functions.sqltext import quote_timestamp
from rowfence.operators.materialize import checkpointed
from rowfence.operators.partitions import repartition_with_salt
from rowfence.schemas import STATUS_SUCCEEDED
from rowfence.session import run_concurrently


def find_ungranted_workspaces(
    sources: Mapping[str, DataFrame],
    account_mapping: DataFrame,
    custom_mapping: DataFrame,
    registry: DataFrame,
) -> DataFrame:
    """Return, per source, the workspace ids (including null) that have rows but no grants."""

    def find_in_source(name: str, source: DataFrame) -> DataFrame:
        key_type = source.schema[WORKSPACE_KEY].dataType
        grants = grant_rows(account_mapping, custom_mapping, key_type)
        tagged_ids = (
            source.selectExpr(WORKSPACE_KEY, "'source' AS place")
            .union(grants.selectExpr(WORKSPACE_KEY, "'mapping'"))
            .union(
                registry.selectExpr(
                    key_from_number_sql(key_type), "'registry'"
                ).dropna()
            )
        )
        workspaces = tagged_ids.groupBy(WORKSPACE_KEY).agg(
            expr("count_if(place = 'source') AS row_count"),
            expr("bool_or(place = 'mapping') AS granted"),
            expr("bool_or(place = 'registry') AS registered"),
        )
        return workspaces.filter("row_count > 0 AND NOT granted").select(
            lit(name).alias("source_name"),
            col(WORKSPACE_KEY).cast("string"),
            "row_count",
            "registered",
        )

    return reduce(
        DataFrame.union, (find_in_source(name, df) for name, df in sources.items())
    )


def find_activity_without_grant(
    audit_log: DataFrame, policy: AccessPolicy
) -> DataFrame:
    """Summarize distinct events per workspace and actor where the actor lacks workspace access."""
    event_columns = ("event_id", "event_time", "status_code")
    events = audit_log.select(*event_columns, *ACTIVITY).dropna(subset=ACTIVITY)
    salted = repartition_with_salt(events, ACTIVITY, dealt_by="event_id")
    # Deduplicate with a single sort; `distinct` would keep two hash tables of the task's rows.
    window = Window.partitionBy(*ACTIVITY, "slice").orderBy(*event_columns)
    flagged = salted.withColumn(
        "is_copy", row_number().over(window) > rank().over(window)
    )
    activity = (
        flagged.filter("NOT is_copy")
        .groupBy(*ACTIVITY)
        .agg(
            expr("count(1) AS events"),
            expr(f"count_if(status_code = {STATUS_SUCCEEDED}) AS succeeded"),
            expr("min(event_time) AS first_event_time"),
            # The struct forces a sort aggregate instead of a hash aggregate, reusing the sort above.
            expr("max(struct(event_time)).event_time AS last_event_time"),
        )
    )
    (activity, _), lookup = run_concurrently(
        audit_log.sparkSession,
        lambda: checkpointed(activity),
        lambda: GrantLookup.of(policy),
    )
    return lookup.uncovered(activity)


def find_idle_grants(
    audit_log: DataFrame, policy: AccessPolicy, idle_for: timedelta = timedelta(days=30)
) -> DataFrame:
    """Return grants unused within `idle_for` of the latest audit event, with their last use."""
    last_seen = audit_log.groupBy(*ACTIVITY).agg(expr("max(event_time) AS seen_at"))
    (last_seen, metrics), lookup = run_concurrently(
        audit_log.sparkSession,
        lambda: checkpointed(last_seen, log_end="max(seen_at)"),
        lambda: GrantLookup.of(policy),
    )
    grant_usage = lookup.covering(last_seen.dropna()).groupBy(
        WORKSPACE_KEY, "identity_name"
    )
    grants = lookup.grants.rows.join(
        grant_usage.agg(expr("max(seen_at) AS last_used_at")),
        [WORKSPACE_KEY, "identity_name"],
        "left",
    )
    if metrics["log_end"] is None:
        return grants
    cutoff = quote_timestamp(metrics["log_end"] - idle_for)
    return grants.filter(f"last_used_at IS NULL OR last_used_at < {cutoff}")
