"""Data quality checks on the mappings: invalid grants, name collisions and unlisted workspaces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, trim

from rowfence.access.names import get_current_names
from rowfence.access.policy import AccessPolicy
from rowfence.functions.ids import WORKSPACE_KEY, bigint_sql
from rowfence.functions.text import ascii_lower, ascii_trim
from rowfence.operators.joins import join_lookup, build_lookups
from rowfence.sources.assignments import IS_ADMIN, GRANT_KEYS
from rowfence.sources.listings import parse_identified_lines


def lint_grants(policy: AccessPolicy, registry: DataFrame) -> DataFrame:
    """Validate the workspace ID and identity of each distinct custom grant and count its `copies`.

    `id_status` is 'missing', 'malformed', 'unregistered', 'not_plain' (non-canonical, so it would
    not match a string key) or 'ok'. `identity_status` is 'missing', 'ok', 'near_miss' (matches a
    known identity only after trimming and lowercasing) or 'unknown'.
    """
    normalized_name = ascii_lower(ascii_trim("identity_name")).alias("folded")
    known_identities = policy.account_mapping.select("identity_name").union(
        policy.group_members.selectExpr("explode(array(group_name, member_name))")
    )
    id_lookup, name_lookup, normalized_lookup = build_lookups(
        registry.selectExpr(
            f"{WORKSPACE_KEY} AS number", "true AS is_registered"
        ).distinct(),
        known_identities.selectExpr("identity_name", "true AS is_known").distinct(),
        known_identities.select(normalized_name, expr("true AS is_near")).distinct(),
    )
    grants = (
        policy.custom_mapping.groupBy(WORKSPACE_KEY, "identity_name")
        .agg(expr("count(1) AS copies"))
        .select(
            "*",
            normalized_name,
            ascii_trim(WORKSPACE_KEY).alias("digits"),
            expr(f"{bigint_sql(WORKSPACE_KEY)} AS number"),
        )
    )
    for lookup, join_key in (
        (id_lookup, "number"),
        (name_lookup, "identity_name"),
        (normalized_lookup, "folded"),
    ):
        grants = lookup.join(grants, join_key, "left")
    return grants.selectExpr(
        WORKSPACE_KEY,
        "identity_name",
        "copies",
        f"""CASE WHEN coalesce(digits, '') = '' THEN 'missing'
                 WHEN number IS NULL THEN 'malformed'
                 WHEN is_registered IS NULL THEN 'unregistered'
                 WHEN {WORKSPACE_KEY} <> STRING(number) THEN 'not_plain'
                 ELSE 'ok' END AS id_status""",
        """CASE WHEN coalesce(folded, '') = '' THEN 'missing'
                WHEN is_known THEN 'ok'
                WHEN is_near THEN 'near_miss'
                ELSE 'unknown' END AS identity_status""",
    )


def find_name_collisions(policy: AccessPolicy) -> DataFrame:
    """Return normalized names that have multiple spellings or multiple identity types.

    `shares_access` flags a spelling used by both a group and a non-group identity. The views cannot
    distinguish the two, so each gets access to the other's workspaces.
    """
    identities = (
        policy.account_mapping.selectExpr(
            "identity_name AS name", "identity_type AS kind"
        )
        .union(policy.custom_mapping.selectExpr("identity_name", "NULL"))
        .union(
            policy.group_members.selectExpr(
                "stack(2, group_name, 'group', member_name, NULL)"
            )
        )
        .filter("name IS NOT NULL")
    )
    types_by_name = (
        identities.distinct()
        .groupBy("name")
        .agg(expr("collect_set(kind) AS own_kinds"))
    )
    return (
        types_by_name.groupBy(ascii_lower(trim("name")).alias("folded_name"))
        .agg(
            expr("array_sort(collect_list(name)) AS spellings"),
            expr(
                "array_sort(array_distinct(flatten(collect_list(own_kinds)))) AS kinds"
            ),
            expr(
                "any(array_contains(own_kinds, 'group') AND size(own_kinds) > 1) AS shares_access"
            ),
        )
        .filter("size(spellings) > 1 OR size(kinds) > 1")
    )


def find_unlisted_workspaces(
    listings: DataFrame, registry: DataFrame, grants: DataFrame
) -> DataFrame:
    """Return known workspaces missing from the latest poll, with their grant counts."""
    workspace_records = (
        parse_identified_lines(listings)
        .select(WORKSPACE_KEY, "polled_at")
        .union(
            registry.filter(f"{WORKSPACE_KEY} IS NOT NULL").selectExpr(
                WORKSPACE_KEY, "NULL"
            )
        )
    )
    known_workspaces = workspace_records.groupBy(WORKSPACE_KEY).agg(
        expr("max(polled_at) AS last_listed_at")
    )
    latest_poll_time = listings.selectExpr("max(polled_at)").scalar()
    unlisted = known_workspaces.filter(
        isnull("last_listed_at") | (col("last_listed_at") < latest_poll_time)
    )
    grant_counts = grants.groupBy(WORKSPACE_KEY).agg(
        expr("count(DISTINCT identity_name) AS open_grants")
    )
    return unlisted.join(grant_counts, WORKSPACE_KEY, "left").fillna({"open_grants": 0})


def find_under_administered_workspaces(
    registry: DataFrame, account_mapping: DataFrame, group_members: DataFrame
) -> DataFrame:
    """Return registered workspaces with at most one admin, named in `sole_admin` (null if none).

    The min and max member names of each group are enough to distinguish one admin from several,
    so groups are not fully expanded.
    """
    min_max_members = group_members.groupBy(expr("group_name AS identity_name")).agg(
        expr("array(min(member_name), max(member_name)) AS members")
    )
    admin_grants = account_mapping.filter(IS_ADMIN).dropna(subset=GRANT_KEYS)
    admins = join_lookup(
        admin_grants, min_max_members, "identity_name", "left"
    ).selectExpr(
        WORKSPACE_KEY,
        """explode(CASE
               WHEN identity_type IN ('user', 'service_principal') THEN array(identity_name)
               WHEN identity_type = 'group' THEN members
           END) AS admin""",
    )
    admin_summary = admins.groupBy(WORKSPACE_KEY).agg(
        expr("min(admin) AS sole_admin"),
        expr("min(admin) <> max(admin) AS has_several"),
    )
    workspaces = get_current_names(registry).join(admin_summary, WORKSPACE_KEY, "left")
    return workspaces.filter("has_several IS NOT TRUE").drop("has_several")
