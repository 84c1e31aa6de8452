"""Resolve a reader's access from the account mapping, custom mapping and group memberships."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import DataType

from rowfence.access.names import NAME_COLUMN, get_current_names, resolve_name_column
from rowfence.functions.ids import (
    WORKSPACE_KEY,
    bigint_sql,
    key_from_number_sql,
    key_from_text_sql,
)
from rowfence.functions.sqltext import quote_name
from rowfence.operators.joins import Lookup, join_lookup
from rowfence.schemas import BIGINT

# Standard names of the tables that make up an `AccessPolicy`, in field order.
GRANT_TABLES = ("identity_mapping", "custom_mapping", "group_members")


def combine_entitlements(
    account_mapping: DataFrame, custom_mapping: DataFrame
) -> DataFrame:
    """Union both mappings, with each row's `origin` and its workspace id as string and bigint."""
    account = account_mapping.selectExpr(
        "'account' AS origin",
        f"CAST({WORKSPACE_KEY} AS STRING) AS {WORKSPACE_KEY}",
        f"{WORKSPACE_KEY} AS workspace_number",
        "identity_name",
    )
    custom = custom_mapping.selectExpr(
        "'custom'", WORKSPACE_KEY, bigint_sql(WORKSPACE_KEY), "identity_name"
    )
    return account.union(custom)


def grant_rows(
    account_mapping: DataFrame, custom_mapping: DataFrame, key_type: DataType = BIGINT
) -> DataFrame:
    """Return (workspace_id, identity_name, by_account) for each valid row of both mappings."""
    account = account_mapping.selectExpr(
        f"{key_from_number_sql(key_type)} AS {WORKSPACE_KEY}",
        "identity_name",
        "true AS by_account",
    )
    custom = custom_mapping.selectExpr(
        key_from_text_sql(key_type), "identity_name", "false"
    )
    return account.union(custom).filter(
        f"{WORKSPACE_KEY} IS NOT NULL AND identity_name IS NOT NULL"
    )


def get_reader_identities(reader: str, group_members: DataFrame) -> DataFrame:
    """Return the reader's name and direct groups as `identity_name`."""
    reader_identity = group_members.sparkSession.sql(
        "VALUES (?) AS own (identity_name)", [reader]
    )
    return reader_identity.union(
        group_members.filter(col("member_name") == reader).select("group_name")
    )


def count_rows_per_workspace(source: DataFrame, count_column: str) -> DataFrame:
    """Return the row count per `workspace_id`, including null, as `count_column`."""
    return source.groupBy(WORKSPACE_KEY).agg(expr(f"count(1) AS {count_column}"))


@dataclass(frozen=True, eq=False)
class AccessPolicy:
    """Workspace grants and group memberships that determine reader access.

    Names match exactly and nulls never match. `key_type` is the type of the source's join key
    and determines whether ids are compared as exact strings or as numbers. With a numeric
    comparison, non-numeric ids in the custom mapping grant no access.
    """

    account_mapping: DataFrame
    custom_mapping: DataFrame
    group_members: DataFrame

    def grant_rows(self, key_type: DataType = BIGINT) -> DataFrame:
        return grant_rows(self.account_mapping, self.custom_mapping, key_type)

    def grants(self, key_type: DataType = BIGINT) -> DataFrame:
        """Deduplicate `grant_rows`; `by_account` flags pairs present in the account mapping."""
        grouped = self.grant_rows(key_type).groupBy(WORKSPACE_KEY, "identity_name")
        return grouped.agg(expr("bool_or(by_account) AS by_account"))

    def group_grants(self, key_type: DataType = BIGINT) -> DataFrame:
        """Return distinct (workspace_id, group_name) pairs for grants to groups."""
        group_grants = self.groups.join(
            self.grant_rows(key_type), "identity_name", "semi"
        )
        return group_grants.selectExpr(
            WORKSPACE_KEY, "identity_name AS group_name"
        ).distinct()

    @cached_property
    def groups(self) -> Lookup:
        """Lookup of (identity_name, is_group) for names with members; all others are readers."""
        names = self.group_members.selectExpr(
            "group_name AS identity_name", "true AS is_group"
        )
        return Lookup.of(names.distinct())

    def reader_memberships(self) -> DataFrame:
        """Return distinct (reader_name, group_name) pairs, excluding members that are groups."""
        members = self.group_members.selectExpr(
            "member_name AS identity_name", "group_name"
        )
        readers = self.groups.join(members, "identity_name", "anti")
        return readers.withColumnRenamed("identity_name", "reader_name").distinct()

    def readers(self) -> DataFrame:
        """Return every non-group identity in the mappings or memberships as `reader_name`."""
        names = (
            combine_entitlements(self.account_mapping, self.custom_mapping)
            .select("identity_name")
            .union(self.group_members.select("member_name"))
            .filter("identity_name IS NOT NULL")
        )
        return self.groups.join(names.distinct(), "identity_name", "anti").toDF(
            "reader_name"
        )

    def grants_to(self, reader: str, key_type: DataType = BIGINT) -> DataFrame:
        """Return the `grant_rows` for `reader` and their direct groups."""
        identities = get_reader_identities(reader, self.group_members)
        return self.grant_rows(key_type).join(identities, "identity_name", "semi")

    def visible(self, reader: str, key_type: DataType = BIGINT) -> DataFrame:
        """Return the distinct `workspace_id` values visible to `reader`."""
        return self.grants_to(reader, key_type).select(WORKSPACE_KEY).distinct()

    def explain_visible(self, reader: str, registry: DataFrame) -> DataFrame:
        """Return each workspace visible to `reader`, with the granting identities and mappings."""
        grant_sources = (
            self.grants_to(reader)
            .groupBy(WORKSPACE_KEY)
            .agg(
                expr("array_sort(collect_set(identity_name)) AS via_identities"),
                expr("bool_or(by_account) AS by_account"),
                expr("bool_or(NOT by_account) AS by_custom"),
            )
        )
        with_names = grant_sources.join(
            get_current_names(registry), WORKSPACE_KEY, "left"
        )
        return with_names.select(
            WORKSPACE_KEY, NAME_COLUMN, "via_identities", "by_account", "by_custom"
        )

    def restrict(self, source: DataFrame, reader: str) -> DataFrame:
        """Filter `source` to the rows visible to `reader`, preserving columns and duplicates."""
        visible_ids = self.visible(reader, source.schema[WORKSPACE_KEY].dataType)
        return join_lookup(source, visible_ids, WORKSPACE_KEY, "semi").select(
            *map(quote_name, source.columns)
        )

    def scope(
        self, reader: str, registry: DataFrame, key_type: DataType = BIGINT
    ) -> AccessScope:
        """Snapshot the reader's visible workspaces and their names for reuse across inputs."""
        names = get_current_names(registry, key_type).toDF(WORKSPACE_KEY, "_name")
        return AccessScope(
            Lookup.of(self.visible(reader, key_type).join(names, WORKSPACE_KEY, "left"))
        )


@dataclass(frozen=True)
class AccessScope:
    """Applies the row filter and projection of a restricted view to any DataFrame."""

    workspaces: Lookup

    def apply(self, source: DataFrame) -> DataFrame:
        """Return the visible rows with the workspace name prepended (null if unregistered)."""
        name_expr = f"_name AS {resolve_name_column(source.columns)}"
        return self.workspaces.join(source, WORKSPACE_KEY).selectExpr(
            name_expr, *map(quote_name, source.columns)
        )
