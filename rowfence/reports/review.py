"""Access review metrics: how much each reader can access and which grants provide that access."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StringType

from rowfence.access.names import get_current_names
from rowfence.access.policy import AccessPolicy, count_rows_per_workspace
from rowfence.access.probe import GrantLookup
from rowfence.access.reach import CompactAccessMatrix, compute_group_sizes
from rowfence.functions.ids import WORKSPACE_KEY
from rowfence.functions.sets import set_fingerprint
from rowfence.operators.joins import Lookup, join_lookup, join_skewed
from rowfence.operators.materialize import checkpointed
from rowfence.schemas import BIGINT, TEXT


def workspace_review(policy: AccessPolicy, registry: DataFrame) -> DataFrame:
    """Count the identities, groups and readers of each registered or granted workspace.

    `custom_only_readers` counts readers who would have no access without the custom mapping.
    """
    matrix = CompactAccessMatrix.of(policy)
    grant_counts = policy.groups.join(
        matrix.grants, "identity_name", "left"
    ).selectExpr(
        WORKSPACE_KEY, "1 AS granted_identities", "INT(is_group) AS granted_groups"
    )
    cohort_sizes = matrix.cohorts.groupBy("cohort").agg(expr("count(1) AS readers"))
    cohort_counts = join_skewed(matrix.shared, cohort_sizes, ["cohort"]).selectExpr(
        WORKSPACE_KEY, "readers", "IF(by_account, 0, readers) AS custom_only_readers"
    )
    personal_counts = matrix.only_personal().selectExpr(
        WORKSPACE_KEY, "1 AS readers", "INT(NOT by_account) AS custom_only_readers"
    )
    # These readers were counted as custom-only with their cohort, but have an account grant too.
    corrections = matrix.personal.filter(
        "by_account AND NOT also_shared.by_account"
    ).selectExpr(WORKSPACE_KEY, "-1 AS custom_only_readers")
    totals = _sum_by_key(
        WORKSPACE_KEY, grant_counts, cohort_counts, personal_counts, corrections
    )
    return get_current_names(registry).join(totals, WORKSPACE_KEY, "full").fillna(0)


def row_exposure(policy: AccessPolicy, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows each reader can access, with one output column per key in `sources`.

    Each source is pre-aggregated to a count per workspace, so it is scanned once for all readers.
    """

    def with_typed_key(df: DataFrame) -> DataFrame:
        is_text = isinstance(df.schema[WORKSPACE_KEY].dataType, StringType)
        return df.withColumn(
            WORKSPACE_KEY,
            expr(f"struct({is_text} AS is_text, STRING({WORKSPACE_KEY}) AS id)"),
        )

    grants = with_typed_key(policy.grants(BIGINT)).union(
        with_typed_key(policy.grants(TEXT))
    )
    matrix = CompactAccessMatrix.of(policy, grants)
    source_counts = [
        with_typed_key(count_rows_per_workspace(df, name))
        for name, df in sources.items()
    ]
    count_lookup = Lookup.of(_sum_by_key(WORKSPACE_KEY, *source_counts))

    def join_row_counts(access: DataFrame, grantee_col: str) -> DataFrame:
        return count_lookup.join(
            access.select(grantee_col, WORKSPACE_KEY), WORKSPACE_KEY
        ).drop(WORKSPACE_KEY)

    cohort_counts = matrix.for_cohort_members(
        _sum_by_key("cohort", join_row_counts(matrix.shared, "cohort"))
    )
    personal_counts = join_row_counts(matrix.only_personal(), "reader_name")
    return _sum_by_key("reader_name", personal_counts, cohort_counts, policy.readers())


def removal_impact(policy: AccessPolicy) -> DataFrame:
    """Count the (reader, workspace) pairs lost and readers affected by removing each group."""
    matrix = CompactAccessMatrix.of(policy)
    cohort_losses = matrix.shared.groupBy("cohort", "group_name").agg(
        expr("count(1) AS lost")
    )
    # Readers who also have a personal grant path keep access when their cohort loses it.
    losses = (
        matrix.only_personal()
        .selectExpr("group_name", "reader_name", "1 AS lost")
        .unionByName(matrix.for_cohort_members(cohort_losses))
        .union(
            matrix.personal.selectExpr("also_shared.group_name", "reader_name", "-1")
        )
        .filter("group_name IS NOT NULL")
        .groupBy("group_name", "reader_name")
        .agg(expr("sum(lost) AS lost"))
        .selectExpr(
            "group_name", "lost AS lost_pairs", "INT(lost > 0) AS affected_readers"
        )
    )
    group_grants = policy.groups.join(matrix.grants, "identity_name", "semi")
    all_groups = policy.groups.rows.selectExpr("identity_name AS group_name")
    return _sum_by_key(
        "group_name",
        compute_group_sizes(group_grants, matrix.memberships),
        losses,
        all_groups,
    )


def access_classes(policy: AccessPolicy) -> DataFrame:
    """Assign each reader with any access to an equivalence class based on its set of workspaces."""
    matrix = CompactAccessMatrix.of(policy)

    def compute_fingerprints(access: DataFrame, grantee_col: str) -> DataFrame:
        return access.groupBy(grantee_col).agg(
            set_fingerprint(WORKSPACE_KEY).alias("part")
        )

    cohort_fingerprints = matrix.for_cohort_members(
        compute_fingerprints(matrix.shared, "cohort")
    )
    reader_fingerprints, _ = checkpointed(
        compute_fingerprints(matrix.only_personal(), "reader_name")
        .union(cohort_fingerprints)
        .groupBy("reader_name")
        .agg(
            expr("sum(part.size) AS workspaces"),
            expr("bit_xor(part.first_hash) AS first_hash"),
            expr("bit_xor(part.second_hash) AS second_hash"),
        )
    )
    fingerprint_cols = ["workspaces", "first_hash", "second_hash"]
    classes = reader_fingerprints.groupBy(*fingerprint_cols).agg(
        expr("min(reader_name) AS class_name"), expr("count(1) AS class_size")
    )
    classified_readers = join_lookup(reader_fingerprints, classes, fingerprint_cols)
    return classified_readers.select(
        "reader_name", "class_name", "class_size", "workspaces"
    )


def find_redundant_grants(policy: AccessPolicy) -> DataFrame:
    """Return custom grants duplicated in the account mapping or covered by a reader's group.

    Group grants are never reported as covered by a group, so all results can be deleted together.
    """
    grants = (
        policy.grant_rows()
        .groupBy(WORKSPACE_KEY, "identity_name")
        .agg(
            expr("bool_or(by_account) AS by_account"),
            expr("bool_or(NOT by_account) AS by_custom"),
        )
    )
    grant_lookup = GrantLookup.of(policy, grants)
    custom_grants = grant_lookup.grants.rows.filter("by_custom")
    duplicate_grants = custom_grants.filter("by_account").selectExpr(
        WORKSPACE_KEY,
        "identity_name",
        "'in_account_mapping' AS reason",
        "STRING(NULL) AS covering_group",
    )
    reader_grants = policy.groups.join(
        custom_grants.filter("NOT by_account"), "identity_name", "anti"
    )
    covered_grants = (
        grant_lookup.covering(
            reader_grants.selectExpr(WORKSPACE_KEY, "identity_name AS actor_name")
        )
        .filter("identity_name <> actor_name")
        .groupBy(WORKSPACE_KEY, "actor_name")
        .agg(lit("via_group"), F.min("identity_name"))
    )
    return duplicate_grants.union(covered_grants)


def _sum_by_key(key: str, *dfs: DataFrame) -> DataFrame:
    """Union `dfs` by name and sum all other columns per `key`, treating missing columns as 0."""
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    sum_exprs = [
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in combined.columns
        if name != key
    ]
    return combined.groupBy(key).agg(*sum_exprs)
