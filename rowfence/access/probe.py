"""Check (workspace_id, actor_name) pairs against grants without building the full access matrix."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rowfence.access.policy import AccessPolicy
from rowfence.operators.joins import Lookup, build_lookups
from rowfence.session import run_concurrently

ACTIVITY = ("workspace_id", "actor_name")
_GRANT = ("workspace_id", "identity_name")

# Actors with more memberships than this are joined to grants by workspace first.
MANY_GROUPS = 64


class MembershipIndex:
    """Group memberships by actor; `joiners` lists the few actors that exceed `MANY_GROUPS`."""

    def __init__(self, group_members: DataFrame):
        memberships = group_members.selectExpr(
            "member_name AS actor_name", "group_name AS identity_name"
        )
        self.memberships, self.joiners = build_lookups(
            memberships.filter("actor_name <> identity_name").distinct(),
            memberships.groupBy("actor_name")
            .count()
            .filter(f"count > {MANY_GROUPS}")
            .drop("count"),
        )


@dataclass(frozen=True)
class GrantLookup:
    """Finds a workspace's grants to an actor or to the actor's direct groups.

    Groups are never expanded to their members, so large groups cause no extra join fan-out. Each
    pair is normally joined to the actor's groups first. For actors that exceed `MANY_GROUPS`, it
    is joined to the workspace's grants first instead.
    """

    grants: Lookup
    directory: MembershipIndex

    @classmethod
    def of(cls, policy: AccessPolicy, grants: DataFrame | None = None) -> GrantLookup:
        """Build a lookup from `grants` (default: the policy's), which must have unique pairs."""
        grants = policy.grants().select(*_GRANT) if grants is None else grants
        lookups = run_concurrently(
            grants.sparkSession,
            lambda: Lookup.of(grants),
            lambda: MembershipIndex(policy.group_members),
        )
        return cls(*lookups)

    def covering(self, pairs: DataFrame) -> DataFrame:
        """Join the distinct `pairs` to their grants, returning one row per matching grant."""
        memberships = self.directory.memberships
        high_fanout_actors = self.directory.joiners
        direct_candidates = pairs.withColumn("identity_name", col("actor_name"))
        group_candidates = memberships.join(
            high_fanout_actors.join(pairs, "actor_name", "anti"), "actor_name"
        )
        matched = self.grants.join(
            direct_candidates.unionByName(group_candidates), _GRANT
        )
        if high_fanout_actors.count == 0:
            return matched
        workspace_grants = self.grants.join(
            high_fanout_actors.join(pairs, "actor_name", "semi"), "workspace_id"
        )
        return matched.unionByName(
            memberships.join(workspace_grants, ["actor_name", "identity_name"], "semi")
        )

    def uncovered(self, pairs: DataFrame) -> DataFrame:
        """Filter the distinct `pairs` to those with no matching grant."""
        return pairs.join(
            self.covering(pairs.select(*ACTIVITY)), list(ACTIVITY), "anti"
        )
