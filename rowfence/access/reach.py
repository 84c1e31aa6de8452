"""Build the reader-to-workspace access matrix for all readers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowfence.access.policy import AccessPolicy
from rowfence.functions.sets import set_fingerprint
from rowfence.operators.joins import Lookup, join_many_to_many, join_skewed
from rowfence.operators.materialize import checkpoint_all

# A group is broad (high fan-out) if members * workspaces > BROAD_FACTOR * (members + workspaces).
BROAD_FACTOR = 32


def expand_grants_to_readers(
    policy: AccessPolicy,
    grants: DataFrame,
    memberships: DataFrame,
    join_fn: Callable[[DataFrame, DataFrame, str], DataFrame] = join_many_to_many,
) -> DataFrame:
    """Expand each grant to one row per reader; `group_name` is null for direct grants."""
    direct_grants = policy.groups.join(grants, "identity_name", "anti")
    # Direct grants match no memberships, so filter them out first if that needs no shuffle.
    if policy.groups.fits_broadcast:
        grants = policy.groups.join(grants, "identity_name", "semi")
    group_grants = grants.withColumnRenamed("identity_name", "group_name")
    return join_fn(memberships, group_grants, "group_name").unionByName(
        direct_grants.withColumnRenamed("identity_name", "reader_name"),
        allowMissingColumns=True,
    )


def build_access_matrix(policy: AccessPolicy) -> DataFrame:
    """Return one row per reader and visible workspace, with a `direct` flag and `via_groups`."""
    grant_paths = expand_grants_to_readers(
        policy, policy.grants(), policy.reader_memberships()
    )
    return grant_paths.groupBy("reader_name", "workspace_id").agg(
        expr("bool_or(group_name IS NULL) AS direct"),
        expr("array_sort(collect_list(group_name)) AS via_groups"),
    )


@dataclass(frozen=True)
class CompactAccessMatrix:
    """An access matrix that avoids row explosion when a large group has many workspaces.

    Reports that only need counts or sums use this instead of the full matrix. Readers in the
    same set of broad groups form a *cohort*, and those groups' grants are stored once per
    cohort. All other access is stored per reader, in at most `BROAD_FACTOR` rows per input row.

    memberships: reader_name, group_name
    broad: group_name
    cohorts: reader_name, cohort; only for members of broad groups
    shared: cohort, workspace_id, by_account, group_name
    personal: reader_name, workspace_id, by_account, group_name, also_shared

    `by_account` is true if any of a row's grants comes from the account mapping. `group_name` is
    the granting group, set only if the row has exactly one grant. `also_shared` holds the same two
    fields from the cohort's row, if the reader's cohort also has access to that workspace.
    """

    grants: DataFrame
    memberships: DataFrame
    broad: Lookup
    cohorts: DataFrame
    shared: DataFrame
    personal: DataFrame

    @classmethod
    def of(
        cls, policy: AccessPolicy, grants: DataFrame | None = None
    ) -> CompactAccessMatrix:
        """Build the matrix from `grants` (default: the policy's) and the policy's memberships."""
        grants = policy.grants() if grants is None else grants
        grants, memberships = checkpoint_all(grants, policy.reader_memberships())
        is_broad = (
            f"DOUBLE(members) * workspaces > {BROAD_FACTOR} * (members + workspaces)"
        )
        broad_groups = Lookup.of(
            compute_group_sizes(grants, memberships)
            .filter(is_broad)
            .select("group_name")
        )
        narrow_memberships = broad_groups.join(memberships, "group_name", "anti")
        reader_access = _summarize_grant_paths(
            expand_grants_to_readers(
                policy, grants, narrow_memberships, DataFrame.join
            ),
            "reader_name",
        )

        broad_memberships = broad_groups.join(memberships, "group_name", "semi")
        cohorts = broad_memberships.groupBy("reader_name").agg(
            set_fingerprint("group_name").alias("cohort")
        )
        cohort_groups = (
            broad_memberships.join(cohorts, "reader_name")
            .select("cohort", "group_name")
            .distinct()
        )
        group_grants = grants.withColumnRenamed("identity_name", "group_name")
        join_fn = join_many_to_many if broad_groups.count else DataFrame.join
        cohort_access = _summarize_grant_paths(
            join_fn(cohort_groups, group_grants, "group_name"), "cohort"
        )
        if broad_groups.count:
            cohorts, cohort_access, reader_access = checkpoint_all(
                cohorts, cohort_access, reader_access
            )

        join_keys = ["reader_name", "workspace_id"]
        overlap = (
            reader_access.select(*join_keys)
            .join(cohorts, "reader_name")
            .join(cohort_access, ["cohort", "workspace_id"])
            .selectExpr(*join_keys, "struct(by_account, group_name) AS also_shared")
        )
        reader_access = reader_access.join(overlap, join_keys, "left")
        return cls(
            grants, memberships, broad_groups, cohorts, cohort_access, reader_access
        )

    def for_cohort_members(self, cohort_rows: DataFrame) -> DataFrame:
        """Expand each row keyed by `cohort` to one row per `reader_name` in that cohort."""
        return join_skewed(self.cohorts, cohort_rows, ["cohort"]).drop("cohort")

    def only_personal(self) -> DataFrame:
        """Return the `personal` rows for workspaces not already granted to the reader's cohort."""
        return self.personal.filter("also_shared IS NULL")


def compute_group_sizes(grants: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return (group_name, members, workspaces) counts for each identity with a member or grant."""
    member_rows = memberships.selectExpr("group_name", "true AS is_member")
    combined = member_rows.union(grants.selectExpr("identity_name", "false"))
    return combined.groupBy("group_name").agg(
        expr("count_if(is_member) AS members"),
        expr("count_if(NOT is_member) AS workspaces"),
    )


def _summarize_grant_paths(grant_paths: DataFrame, grantee_column: str) -> DataFrame:
    return grant_paths.groupBy(grantee_column, "workspace_id").agg(
        expr("bool_or(by_account) AS by_account"),
        expr("IF(count(1) = 1, min(group_name), NULL) AS group_name"),
    )
