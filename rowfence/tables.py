"""Parquet tables with schema validation and atomic overwrites."""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowfence import schemas, versions
from rowfence.config import Catalog, Deployment, TableName
from rowfence.functions.sqltext import quote_name, quote_string
from rowfence.operators.materialize import observed
from rowfence.operators.upsert import upsert
from rowfence.versions import VersionedFolders

_DEFAULT_LABEL = "data"
_PROGRESS_KEY = "rowfence.progress"


def create_schema(
    spark: SparkSession, catalog: Catalog, schema: str, comment: str = ""
) -> None:
    """Create a schema under its catalog's location if it does not exist."""
    location = (
        f"LOCATION {quote_string(f'{catalog.location}/{schema}')}"
        if catalog.location
        else ""
    )
    name = catalog.schema_sql(schema)
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {name} COMMENT {quote_string(comment)} {location}"
    )


def get_sibling_folder(spark: SparkSession, name: TableName, suffix: str) -> str:
    """Return the path `<table>.<suffix>` in the schema location, creating the schema if needed."""
    create_schema(spark, name.catalog, name.schema)
    schema = spark.catalog.getDatabase(name.catalog.schema_sql(name.schema))
    return f"{unquote(schema.locationUri)}/{name.table}.{suffix}"


def create_table(
    spark: SparkSession, name: TableName, schema: StructType, *clauses: str
) -> None:
    """Create a Parquet table and its parent schema if they do not exist."""
    create_schema(spark, name.catalog, name.schema)
    definition = " ".join([f"({schema.toDDL()}) USING parquet", *clauses])
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name.sql} {definition}")


def describe_table(
    spark: SparkSession, name: TableName, partition_spec: str = ""
) -> dict[str, Any]:
    """Return catalog metadata for a table, a view or the partition given by `partition_spec`."""
    return json.loads(
        spark.sql(f"DESCRIBE EXTENDED {name.sql} {partition_spec} AS JSON").first()[0]
    )


@dataclass(frozen=True)
class StoredTable:
    """A single-writer table with a declared schema.

    Every write validates the schema before creating or changing anything. Overwrites go to a new
    folder, and the catalog location is updated only once the write completes. An interrupted job
    therefore never leaves a partial table, and new data can be derived from the existing data.
    Superseded folders are retained for queries that are still reading them.
    """

    spark: SparkSession
    name: TableName
    schema: StructType
    comment: str = ""
    schema_comment: str = ""

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name.sql)

    def read(self) -> DataFrame:
        return self.spark.table(self.name.sql)

    def fitted(self, rows: DataFrame) -> DataFrame:
        """Select the table's columns from `rows` and mark them all as nullable."""
        return rows.selectExpr(
            *(f"IF(true, {name}, NULL) AS {name}" for name in self.schema.names)
        )

    def create_if_absent(self) -> None:
        if not self.exists():
            self._create()

    def overwrite(self, rows: DataFrame, label: str | None = None) -> int:
        """Overwrite the table with `rows` and return the row count."""
        self._check(rows)
        return self._replace(rows, label)

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], label: str | None = None
    ) -> int:
        """Upsert `rows` on `keys` and return the table's new row count."""
        self._check(rows)
        return self._replace(
            upsert(self.read(), rows, keys) if self.exists() else rows, label
        )

    def append(self, rows: DataFrame) -> None:
        """Append `rows` without rewriting existing data."""
        self._check(rows)
        if self._has_files():
            rows.write.insertInto(self.name.sql)
            self.spark.catalog.refreshTable(self.name.sql)
        else:
            self._replace(rows)

    def append_new(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append rows whose unique key is not already in the table, making reruns idempotent."""
        if self.exists():
            rows = rows.join(self.read(), list(keys), "anti").select(*rows.columns)
        self.append(rows)

    def label(self) -> str | None:
        """Return the label of the current version, or None if the table does not exist.

        The label is part of the folder name, so it is committed atomically with the data. This lets
        a restarted job check whether its last write was committed.
        """
        if not self.exists():
            return None
        return self._description()["location"].rpartition("/")[2].rpartition("-")[0]

    def progress(self) -> str:
        """Return the marker last saved by `note_progress`, or an empty string if there is none."""
        return self._description().get("table_properties", {}).get(_PROGRESS_KEY, "")

    def note_progress(self, marker: str) -> None:
        property_sql = f"'{_PROGRESS_KEY}' = {quote_string(marker)}"
        self.spark.sql(
            f"ALTER TABLE {self.name.sql} SET TBLPROPERTIES ({property_sql})"
        )

    def define_live_view(self) -> None:
        """Create the `<table>_live` view, which exposes the current version to every session.

        Sessions cache table locations and would keep reading a superseded folder. Views are not
        cached, so this one references the folder directly and is redefined on every overwrite.
        """
        version = VersionedFolders.name_of(self._description().get("location", ""))
        self._point_live_view(version and f"{self._versions.root}/{version}")

    def discard_replaced(self) -> list[str]:
        """Delete superseded folders written by this process and return those from earlier runs."""
        in_use = {VersionedFolders.name_of(self._description()["location"])}
        return self._versions.discard_own(self._versions.superseded(in_use))

    @cached_property
    def _versions(self) -> VersionedFolders:
        create_schema(
            self.spark, self.name.catalog, self.name.schema, self.schema_comment
        )
        return VersionedFolders(
            self.spark, get_sibling_folder(self.spark, self.name, versions.SUFFIX)
        )

    def _description(self) -> dict[str, Any]:
        return describe_table(self.spark, self.name)

    def _has_files(self) -> bool:
        if not self.exists():
            return False
        self.spark.catalog.refreshTable(self.name.sql)
        return bool(self.read().inputFiles())

    def _point_live_view(self, folder: str | None) -> None:
        source = quote_name("parquet", folder) if folder else self.name.sql
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name.live().sql} AS TABLE {source}"
        )

    def _check(self, rows: DataFrame) -> None:
        """Validate the schema of `rows`, and the schema and format of the table if it exists."""
        schemas.check_schema(rows.schema, self.schema)
        if self.exists():
            if self._description().get("provider", "").lower() != "parquet":
                raise ValueError(f"{self.name.sql} exists but is not a Parquet table.")
            schemas.check_schema(self.read().schema, self.schema.toNullable())

    def _create(self, *clauses: str) -> None:
        create_schema(
            self.spark, self.name.catalog, self.name.schema, self.schema_comment
        )
        comment = f"COMMENT {quote_string(self.comment)}"
        create_table(self.spark, self.name, self.schema, comment, *clauses)

    def _replace(self, rows: DataFrame, label: str | None = None) -> int:
        folder = self._versions.new_folder(label or _DEFAULT_LABEL)
        rows, observation = observed(rows)
        rows.write.parquet(folder)
        # Update the view before the table, so a write interrupted in between is retried, not skipped.
        if self.spark.catalog.tableExists(self.name.live().sql):
            self._point_live_view(folder)
        location = f"LOCATION {quote_string(folder)}"
        if self.exists():
            self.spark.sql(f"ALTER TABLE {self.name.sql} SET {location}")
        else:
            self._create(location)
        return observation.get["count"]


class PartitionedTable:
    """A table partitioned by its last column, which must be a date or a number.

    Partitions are replaced independently. As with `StoredTable`, the new data is fully written
    before the catalog location is updated.
    """

    def __init__(self, spark: SparkSession, name: TableName, schema: StructType):
        self.spark = spark
        self.name = name
        self._columns = schema.names
        self._key = schema[-1].name
        self._versions = VersionedFolders(
            spark, get_sibling_folder(spark, name, versions.SUFFIX)
        )
        if not spark.catalog.tableExists(name.sql):
            location = f"LOCATION {quote_string(self._versions.new_folder())}"
            create_table(spark, name, schema, f"PARTITIONED BY ({self._key})", location)

    def read(self) -> DataFrame:
        return self.spark.table(self.name.sql)

    def append(self, rows: DataFrame) -> None:
        try:
            rows.select(*self._columns).write.insertInto(self.name.sql)
        finally:
            # Micro-batches write through their own session, leaving this session's cache stale.
            self.spark.catalog.refreshTable(self.name.sql)

    def replace(
        self, rows: DataFrame, partitions: Collection[object] | None = None
    ) -> None:
        """Overwrite `partitions` (all by default) with `rows`, leaving the others unchanged."""
        requested = (
            self._partitions() if partitions is None else set(map(str, partitions))
        )
        folder = self._versions.new_folder()
        rows, observation = observed(
            rows.select(*self._columns), filled=f"collect_set(STRING({self._key}))"
        )
        rows.write.partitionBy(self._key).parquet(folder)
        written = set(observation.get["filled"])
        existing = self._partitions()

        def alter_table(action: str, clauses: list[str], separator: str = " ") -> None:
            if clauses:
                self.spark.sql(
                    f"ALTER TABLE {self.name.sql} {action} {separator.join(clauses)}"
                )

        def location_sql(value: str) -> str:
            return f"LOCATION {quote_string(f'{folder}/{self._key}={value}')}"

        for value in written & existing:
            alter_table(self._clause(value), ["SET", location_sql(value)])
        alter_table(
            "ADD",
            [
                f"{self._clause(value)} {location_sql(value)}"
                for value in written - existing
            ],
        )
        # Move the default location so appends to a dropped partition do not pick up its stale files.
        alter_table("SET LOCATION", [quote_string(folder)])
        alter_table(
            "DROP",
            [self._clause(value) for value in requested & existing - written],
            ", ",
        )

    def locations(self) -> dict[str, str]:
        """Return each partition's location, keyed by its SQL partition spec."""
        specs = map(self._clause, sorted(self._partitions()))
        return {
            spec: describe_table(self.spark, self.name, spec)["location"]
            for spec in specs
        }

    def discard_replaced(self) -> list[str]:
        """Delete superseded folders written by this process and return those from earlier runs."""
        in_use = set(map(VersionedFolders.name_of, self.locations().values()))
        return self._versions.discard_own(self._versions.superseded(in_use, depth=2))

    def _partitions(self) -> set[str]:
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name.sql}").collect()
        return {row[0].partition("=")[2] for row in partition_rows}

    def _clause(self, value: str) -> str:
        return f"PARTITION ({self._key} = {quote_string(value)})"


@dataclass(frozen=True)
class MappingTables:
    """The tables that store a deployment's access configuration."""

    registry: StoredTable
    account_mapping: StoredTable
    custom_mapping: StoredTable
    group_members: StoredTable
    quarantine: StoredTable
    run_log: StoredTable
    skipped: StoredTable

    @classmethod
    def of(cls, spark: SparkSession, deployment: Deployment) -> MappingTables:
        names = deployment.mappings

        def make_table(name: str, schema: StructType, comment: str) -> StoredTable:
            return StoredTable(
                spark, names.qualified(name), schema, comment, names.comment
            )

        registry_schema = schemas.registry_schema(deployment.cloud)
        return cls(
            make_table(
                names.registry,
                registry_schema,
                "Every workspace that the account has listed",
            ),
            make_table(
                names.account_mapping,
                schemas.ACCOUNT_MAPPING,
                "Grants from the account",
            ),
            make_table(
                names.custom_mapping, schemas.CUSTOM_MAPPING, "Grants kept by hand"
            ),
            make_table(
                names.group_members,
                schemas.GROUP_MEMBERS,
                "Direct members of each group",
            ),
            make_table(
                names.quarantine,
                schemas.REJECTED_LISTINGS,
                "Listing lines that did not load",
            ),
            make_table(
                names.run_log,
                schemas.REFRESH_RUNS,
                "One row for each poll that was applied",
            ),
            make_table(
                names.skipped,
                schemas.SKIPPED_WORKSPACES,
                "Workspaces that a poll had to skip",
            ),
        )
