"""Static reference tables for streaming jobs, reloaded when they change."""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from rowfence.access.policy import GRANT_TABLES, AccessPolicy
from rowfence.config import MappingNames, TableName


class TableReader(Protocol):
    """Reads current table data by logical name. Implemented by `Dataset` and `CatalogTables`."""

    def __getitem__(self, table: str) -> DataFrame: ...


class CatalogTables:
    """Reads a deployment's mapping tables, and any `others` such as `list_prices`."""

    def __init__(
        self, spark: SparkSession, mappings: MappingNames, **others: TableName
    ):
        self._spark = spark
        self._names = others | {
            "identity_mapping": mappings.qualified(mappings.account_mapping),
            "custom_mapping": mappings.qualified(mappings.custom_mapping),
            "group_members": mappings.qualified(mappings.group_members),
            "workspaces_detail": mappings.qualified(mappings.registry),
        }

    def __getitem__(self, table: str) -> DataFrame:
        name = self._names[table].sql
        self._spark.catalog.refreshTable(name)
        return self._spark.table(name)


class RefreshingCache[T]:
    """Caches the result of `build` on a set of tables, rebuilding it when their files change.

    This lets a running stream apply a revocation from its next batch onward, at the cost of a few
    directory listings per batch. If the tables have no input files, it is rebuilt on every access.
    """

    def __init__(self, tables: TableReader, build: Callable[..., T], *table_names: str):
        self._tables = tables
        self._derive = build
        self._names = table_names
        self._files: set[str] = set()

    @classmethod
    def from_policy(
        cls, tables: TableReader, build: Callable[..., T], *others: str
    ) -> RefreshingCache[T]:
        """Create a cache that passes `build` the `AccessPolicy`, then the tables in `others`."""

        def build_with_policy(*input_dfs: DataFrame) -> T:
            account_df, custom_df, members_df, *other_dfs = input_dfs
            return build(AccessPolicy(account_df, custom_df, members_df), *other_dfs)

        return cls(tables, build_with_policy, *GRANT_TABLES, *others)

    def current(self) -> T:
        input_dfs = [self._tables[name] for name in self._names]
        files = {file for df in input_dfs for file in df.inputFiles()}
        if files != self._files or not files:
            self._value, self._files = self._derive(*input_dfs), files
        return self._value
