"""Stricter access policy variants: permission-based and point-in-time access."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, least, lit

from rowfence.functions.ids import WORKSPACE_KEY
from rowfence.operators.joins import Lookup, join_lookup, join_many_to_many
from rowfence.sources.assignments import IS_ADMIN, entries, usable_polls


def get_workspace_admins(
    account_mapping: DataFrame, group_members: DataFrame
) -> DataFrame:
    """Return (reader_name, workspace_id, direct) for every workspace admin.

    Unlike the published views, this checks `identity_type`, so a user and a group with the same
    name do not share grants.
    """
    admins = account_mapping.filter(
        f"{IS_ADMIN} AND {WORKSPACE_KEY} IS NOT NULL AND identity_name IS NOT NULL"
    )
    direct_admins = admins.filter("identity_type IN ('user', 'service_principal')")
    admin_groups = admins.filter("identity_type = 'group'").selectExpr(
        WORKSPACE_KEY, "identity_name AS group_name"
    )
    members = join_many_to_many(
        admin_groups.distinct(), group_members.distinct(), "group_name"
    )
    return (
        direct_admins.selectExpr(
            "identity_name AS reader_name", WORKSPACE_KEY, "true AS direct"
        )
        .union(members.selectExpr("member_name", WORKSPACE_KEY, "false"))
        .groupBy("reader_name", WORKSPACE_KEY)
        .agg(expr("bool_or(direct) AS direct"))
    )


def filter_granted_at_event_time(
    events: DataFrame,
    identities: DataFrame,
    responses: DataFrame,
    initial_mapping: DataFrame,
) -> DataFrame:
    """Keep `events` where one of `identities` had an account grant to the workspace at event time.

    `grants_polled_at` is the latest usable poll as of `event_time`. Before the first one it is
    null and `initial_mapping` applies. Custom mapping grants have no history and are ignored.
    """
    polls = Lookup.of(usable_polls(responses), last_day="CAST(max(polled_at) AS DATE)")
    polled_grants = polls.join(entries(responses), "polled_at", "semi")
    grants = polled_grants.select(
        WORKSPACE_KEY, "identity_name", "polled_at"
    ).unionByName(
        initial_mapping.select(WORKSPACE_KEY, "identity_name"), allowMissingColumns=True
    )
    identity_grants = grants.join(identities, "identity_name", "semi")
    # The struct makes the join key null-safe; a null `polled_at` denotes the initial mapping.
    poll_key_expr = "struct(polled_at) AS poll"
    events_with_poll = _with_effective_poll(events, polls).selectExpr(
        *events.columns, poll_key_expr
    )
    visible_events = join_lookup(
        events_with_poll,
        identity_grants.selectExpr(WORKSPACE_KEY, poll_key_expr).distinct(),
        [WORKSPACE_KEY, "poll"],
        "semi",
    )
    return visible_events.selectExpr(
        *events.columns, "poll.polled_at AS grants_polled_at"
    )


def _with_effective_poll(events: DataFrame, polls: Lookup) -> DataFrame:
    """Add `polled_at`, the latest poll at or before each event, using a day-bucketed as-of join."""
    if polls.count == 0:
        return events.selectExpr("*", "CAST(NULL AS TIMESTAMP_NTZ) AS polled_at")
    date_range_expr = "sequence(CAST(polled_at AS DATE), CAST(coalesce(next_polled_at, polled_at) AS DATE))"
    polls_by_day = (
        polls.rows.selectExpr(f"explode({date_range_expr}) AS day", "polled_at")
        .groupBy("day")
        .agg(expr("collect_list(polled_at) AS polls_of_day"))
    )
    lookup_day = least(col("event_time").cast("date"), lit(polls.figures["last_day"]))
    with_polls = join_lookup(
        events.withColumn("day", lookup_day), polls_by_day, "day", "left"
    )
    latest_poll_expr = "array_max(filter(polls_of_day, poll -> poll <= event_time))"
    return with_polls.selectExpr(*events.columns, f"{latest_poll_expr} AS polled_at")
