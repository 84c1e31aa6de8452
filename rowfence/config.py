"""Deployment configuration: catalogs, mapping table names and view publishing rules."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, replace
from pathlib import Path

from rowfence.functions.sqltext import quote_name

VIEW_PREFIX = "v_"

# Schemas that exist in every catalog and contain nothing to publish.
BUILT_IN_SCHEMAS = ("information_schema", "default")


@dataclass(frozen=True)
class Catalog:
    """A named set of schemas, stored under `location` or, by default, in the warehouse directory.

    Open-source Spark only supports views in its session catalog, so by default schema `s` of
    catalog `c` maps to the session schema `c__s`. With `native`, `c` is a separate Spark catalog.
    """

    name: str
    location: str | None = None
    native: bool = False
    owner: str | None = None

    @property
    def spark_catalog(self) -> str:
        return self.name if self.native else "spark_catalog"

    @property
    def schema_prefix(self) -> str:
        return "" if self.native else f"{self.name}__".lower()

    def schema_sql(self, schema: str) -> str:
        return quote_name(self.spark_catalog, self.schema_prefix + schema)

    def table(self, schema: str, table: str) -> TableName:
        return TableName(self, schema, table)


@dataclass(frozen=True)
class TableName:
    """The fully qualified name of a table, view or function."""

    catalog: Catalog
    schema: str
    table: str

    @property
    def sql(self) -> str:
        return f"{self.catalog.schema_sql(self.schema)}.{quote_name(self.table)}"

    def suffixed(self, suffix: str) -> TableName:
        """Return the name of the companion table `<table>_<suffix>`."""
        return replace(self, table=f"{self.table}_{suffix}")

    def live(self) -> TableName:
        """Return the name of the view that exposes this table's current data to every session."""
        return self.suffixed("live")

    def view(self, catalog: Catalog | None = None) -> TableName:
        """Return this table's view name, in the same schema and optionally in another catalog."""
        return replace(
            self, catalog=catalog or self.catalog, table=VIEW_PREFIX + self.table
        )


@dataclass(frozen=True)
class MappingNames:
    """The catalog, name, table names and comment of the access configuration schema."""

    catalog: Catalog = Catalog("platform")
    schema: str = "access_config"
    registry: str = "workspaces_detail"
    account_mapping: str = "identity_mapping"
    custom_mapping: str = "custom_mapping"
    group_members: str = "group_members"
    quarantine: str = "rejected_listings"
    run_log: str = "refresh_runs"
    skipped: str = "skipped_workspaces"
    comment: str = "Which identities may see the rows of which workspaces"

    def qualified(self, table: str) -> TableName:
        return self.catalog.table(self.schema, table)


@dataclass(frozen=True)
class PublishRules:
    """Rules that control which tables are published as views, and how.

    excluded_schemas: source schemas to skip, in addition to the built-in ones.
    deny_unscoped: skip tables without the workspace key instead of publishing them unfiltered.
    ignore_key_case: match the key column case-insensitively, e.g. `Workspace_ID`.
    admin_group: a group whose direct members can see every mapped workspace.
    follow_new_columns: enable schema evolution, so views include columns added to their source.
    drop_obsolete: drop existing views that these rules would not publish.
    """

    excluded_schemas: tuple[str, ...] = ("__internal_logging",)
    deny_unscoped: bool = False
    ignore_key_case: bool = False
    admin_group: str | None = None
    follow_new_columns: bool = False
    drop_obsolete: bool = False

    @property
    def skipped_schemas(self) -> tuple[str, ...]:
        return (*BUILT_IN_SCHEMAS, *self.excluded_schemas)


@dataclass(frozen=True)
class Deployment:
    """Configuration shared by the setup, refresh and publish jobs.

    `definitions` is a directory that persists catalog DDL between runs when there is no metastore.
    """

    source: Catalog = Catalog("system")
    destination: Catalog = Catalog("system_bu")
    mappings: MappingNames = MappingNames()
    rules: PublishRules = PublishRules()
    cloud: str = "aws"
    definitions: str | None = None

    def __post_init__(self) -> None:
        reserved_names = (self.source.name.lower(), self.mappings.catalog.name.lower())
        if self.destination.name.lower() in reserved_names:
            raise ValueError(
                "The destination is open to all readers and needs its own catalog."
            )

    def with_rules(self, **overrides) -> Deployment:
        return replace(self, rules=replace(self.rules, **overrides))


def load_deployment(path: str | Path) -> Deployment:
    """Load a `Deployment` from a TOML file whose tables and keys match its fields.

    Omitted settings use their defaults. Unknown keys raise an error, because a misspelled rule
    could otherwise publish more data than intended.
    """
    settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    mappings = settings.pop("mappings", {})
    rules = settings.pop("rules", {})
    for section, key in (
        (settings, "source"),
        (settings, "destination"),
        (mappings, "catalog"),
    ):
        if key in section:
            section[key] = Catalog(**section[key])
    if "excluded_schemas" in rules:
        if not isinstance(rules["excluded_schemas"], list):
            raise TypeError("excluded_schemas must be a list of schema names")
        rules["excluded_schemas"] = tuple(rules["excluded_schemas"])
    return Deployment(
        mappings=MappingNames(**mappings), rules=PublishRules(**rules), **settings
    )
