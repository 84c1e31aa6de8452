"""Preview the changes a refresh would make and reconstruct the history that refreshes overwrite."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, struct, when

from rowfence.access.policy import AccessPolicy
from rowfence.access.probe import ACTIVITY, GrantLookup
from rowfence.access.reach import expand_grants_to_readers
from rowfence.functions.ids import WORKSPACE_KEY, bigint_sql
from rowfence.jobs.custom_mapping import IS_ADD, IS_REMOVE, replay_edits
from rowfence.operators.joins import join_lookup
from rowfence.operators.ranking import latest_per_key
from rowfence.sources.assignments import (
    IS_ADMIN,
    GRANT_KEYS,
    entries,
    newest_usable_poll,
    filter_by_poll,
    usable_polls,
)
from rowfence.sources.listings import parse_identified_lines

TRACKED_FIELDS = ("workspace_name", "workspace_status", "pricing_tier")


def mapping_after_refresh(
    responses: DataFrame, account_mapping: DataFrame
) -> DataFrame:
    """Return the entries of the latest usable poll, or the current mapping if no poll is usable."""
    polled_at = newest_usable_poll(responses)
    return (
        account_mapping
        if polled_at is None
        else entries(filter_by_poll(responses, polled_at))
    )


def mapping_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the grants that were 'added' or 'removed', or whose permission set 'changed'."""

    def permissions_sql(side: str) -> str:
        agg_sql = f"array_sort(collect_set(permission) FILTER (WHERE side = '{side}'))"
        return f"IF(any(side = '{side}'), {agg_sql}, NULL) AS {side}_permissions"

    columns = (*GRANT_KEYS, "explode_outer(permissions) AS permission")
    combined = old.selectExpr(*columns, "'old' AS side").union(
        new.selectExpr(*columns, "'new'")
    )
    return (
        combined.dropna(subset=GRANT_KEYS)
        .groupBy(*GRANT_KEYS)
        .agg(expr(permissions_sql("old")), expr(permissions_sql("new")))
        .filter("old_permissions IS DISTINCT FROM new_permissions")
        .selectExpr(
            *GRANT_KEYS,
            """CASE WHEN old_permissions IS NULL THEN 'added'
                    WHEN new_permissions IS NULL THEN 'removed'
                    ELSE 'changed' END AS change_kind""",
            "old_permissions",
            "new_permissions",
        )
    )


def access_changes(policy: AccessPolicy, new_account_mapping: DataFrame) -> DataFrame:
    """Return the readers who 'gained' or 'lost' workspace access under a new account mapping.

    Only changed grants are expanded to readers. Each affected reader is then checked against all
    grants, old and new, because another grant may still cover the workspace.
    """
    new_policy = replace(policy, account_mapping=new_account_mapping)
    grants = (
        policy.grant_rows()
        .selectExpr(*GRANT_KEYS, "false AS is_new")
        .union(new_policy.grant_rows().selectExpr(*GRANT_KEYS, "true"))
        .groupBy(*GRANT_KEYS)
        .agg(expr("any(NOT is_new) AS before"), expr("any(is_new) AS after"))
    )
    lookup = GrantLookup.of(policy, grants)
    affected = expand_grants_to_readers(
        policy,
        lookup.grants.rows.filter("before <> after"),
        policy.reader_memberships(),
    )
    return (
        lookup.covering(
            affected.selectExpr(WORKSPACE_KEY, "reader_name AS actor_name").distinct()
        )
        .groupBy(expr("actor_name AS reader_name"), WORKSPACE_KEY)
        .agg(expr("any(before) AS before"), expr("any(after) AS after"))
        .filter("before <> after")
        .selectExpr(
            "reader_name", WORKSPACE_KEY, "IF(after, 'gained', 'lost') AS change_kind"
        )
    )


def find_unanswered_workspace_losses(
    responses: DataFrame, account_mapping: DataFrame
) -> DataFrame:
    """Return workspaces that would lose all grants on refresh for lack of a successful response.

    `cause` is 'skipped' if the latest usable poll has the tolerated error for the workspace and
    'not_asked' if it has no response. In both cases the revocation is unintended.
    """
    polled_at = newest_usable_poll(responses)
    if polled_at is None:
        account_mapping = account_mapping.limit(0)
        polled_at = datetime.min
    grouped_responses = filter_by_poll(responses, polled_at).groupBy(WORKSPACE_KEY)
    grouped_grants = account_mapping.dropna(subset=GRANT_KEYS).groupBy(WORKSPACE_KEY)
    return (
        grouped_grants.agg(expr("count(DISTINCT identity_name) AS lost_identities"))
        .join(
            grouped_responses.agg(expr("any(error_message IS NULL) AS answered")),
            WORKSPACE_KEY,
            "left",
        )
        .filter("answered IS NOT TRUE")
        .selectExpr(
            WORKSPACE_KEY,
            "nvl2(answered, 'skipped', 'not_asked') AS cause",
            "lost_identities",
        )
    )


def find_ineffective_revocations(policy: AccessPolicy, edits: DataFrame) -> DataFrame:
    """Return grants whose latest edit is a removal but whose identity still has workspace access.

    `still_own` is true if a direct grant remains, in the account mapping or under a differently
    formatted id. `covering_group` is the first by name of the identity's groups with a grant.
    """
    valid_edits = edits.filter(f"{IS_ADD} OR {IS_REMOVE}")
    latest_edits = latest_per_key(valid_edits, GRANT_KEYS, ["edited_at", "edit_id"])
    revoked = latest_edits.filter(IS_REMOVE).selectExpr(
        bigint_sql(WORKSPACE_KEY), "identity_name"
    )
    new_policy = replace(
        policy, custom_mapping=replay_edits(policy.custom_mapping, edits)
    )
    return (
        GrantLookup.of(new_policy)
        .covering(revoked.toDF(*ACTIVITY).dropna().distinct())
        .groupBy(*ACTIVITY)
        .agg(
            expr("any(identity_name = actor_name) AS still_own"),
            expr("min(nullif(identity_name, actor_name)) AS covering_group"),
        )
        .withColumnRenamed("actor_name", "identity_name")
    )


def assignment_periods(responses: DataFrame) -> DataFrame:
    """Return the validity periods of each identity's workspace assignments, with admin status.

    A period is a run of consecutive usable polls. `valid_to` is the first usable poll after it,
    or null. A (workspace, identity) pair has at most one row per poll, so window partitions do
    not grow with account size.
    """
    grouped_entries = (
        entries(responses).dropna(subset=GRANT_KEYS).groupBy(*GRANT_KEYS, "polled_at")
    )
    states = join_lookup(
        grouped_entries.agg(expr(f"any({IS_ADMIN}) AS is_admin")),
        usable_polls(responses),
        "polled_at",
    )
    window = Window.partitionBy(*GRANT_KEYS, "is_admin").orderBy("polled_at")
    is_consecutive = lag("next_polled_at").over(window).eqNullSafe(col("polled_at"))
    return (
        states.withColumn("opened_at", when(~is_consecutive, col("polled_at")))
        .withColumn("valid_from", F.max("opened_at").over(window))
        .groupBy(*GRANT_KEYS, "is_admin", "valid_from")
        .agg(expr("max_by(next_polled_at, polled_at) AS valid_to"))
        .select(*GRANT_KEYS, "valid_from", "valid_to", "is_admin")
    )


def workspace_changes(listings: DataFrame) -> DataFrame:
    """Return each change to a workspace's name, status or tier between its successive polls."""
    lines = parse_identified_lines(listings, *TRACKED_FIELDS)
    snapshots = latest_per_key(lines, [WORKSPACE_KEY, "polled_at"], ["line_id"])
    previous = lag(struct(*TRACKED_FIELDS)).over(
        Window.partitionBy(WORKSPACE_KEY).orderBy("polled_at")
    )
    stack_args = ", ".join(
        f"'{field}', previous.{field}, {field}" for field in TRACKED_FIELDS
    )
    return (
        snapshots.withColumn("previous", previous)
        .filter("previous IS NOT NULL")
        .selectExpr(
            WORKSPACE_KEY,
            "polled_at",
            f"stack({len(TRACKED_FIELDS)}, {stack_args}) AS (field_name, old_value, new_value)",
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )
