"""Nested group membership resolution.

Only members that are themselves groups can extend a path. The iterative algorithms therefore run
on the small set of group-to-group edges, and all other members are added with one join afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from rowfence.access.policy import AccessPolicy
from rowfence.functions.ids import WORKSPACE_KEY
from rowfence.operators.components import (
    describe_components,
    strongly_connected_components,
)
from rowfence.operators.joins import join_lookup, join_many_to_many
from rowfence.operators.paths import distances_from, shortest_paths


def get_nested_group_edges(group_members: DataFrame) -> DataFrame:
    """Return the edges from each group (`source`) to its direct subgroups (`target`)."""
    edges = group_members.selectExpr("group_name AS source", "member_name AS target")
    groups = group_members.selectExpr("group_name AS target").distinct()
    return join_lookup(edges, groups, "target", "semi").select("source", "target")


def flatten_groups(group_members: DataFrame) -> DataFrame:
    """Return (group_name, member_name, depth) for direct and transitive members, at minimum depth.

    Storing the result in place of the direct memberships makes published views honour nested groups.
    """
    direct = group_members.selectExpr("group_name", "member_name", "1 AS depth")
    subgroup_members = group_members.selectExpr(
        "group_name AS target", "member_name"
    ).distinct()
    indirect = join_many_to_many(
        subgroup_members,
        shortest_paths(get_nested_group_edges(group_members)),
        "target",
    )
    memberships = direct.union(indirect.selectExpr("source", "member_name", "hops + 1"))
    return memberships.groupBy("group_name", "member_name").agg(
        expr("min(depth) AS depth")
    )


def find_group_cycles(group_members: DataFrame) -> DataFrame:
    """Return groups in a membership cycle, with their component's minimum group name and size."""
    components = describe_components(
        strongly_connected_components(get_nested_group_edges(group_members))
    )
    return components.toDF("group_name", "ring_name", "ring_size")


def resolve_nested_grants(policy: AccessPolicy, reader: str) -> DataFrame:
    """Return (workspace_id, depth) for grants to `reader` (depth 0) or to any ancestor group."""
    members = policy.group_members
    reversed_edges = get_nested_group_edges(members).selectExpr(
        "target AS source", "source AS target"
    )
    direct_groups = members.filter(col("member_name") == reader).selectExpr(
        "group_name AS node"
    )
    groups = distances_from(direct_groups, reversed_edges).selectExpr(
        "node AS identity_name", "hops + 1 AS depth"
    )
    identities = groups.union(members.sparkSession.sql("VALUES (?, 0)", [reader]))
    reader_grants = policy.grant_rows().join(identities, "identity_name")
    return reader_grants.groupBy(WORKSPACE_KEY).agg(expr("min(depth) AS depth"))
