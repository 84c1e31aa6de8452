"""Isolated deployment over a directory of tables, for testing jobs without touching production."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rowfence.access.identity import read_view_as
from rowfence.access.policy import GRANT_TABLES
from rowfence.config import Catalog, Deployment, MappingNames, TableName
from rowfence.functions.sqltext import quote_string
from rowfence.jobs.publish import Publisher
from rowfence.session import new_scratch_dir
from rowfence.sources.dataset import TABLE_SCHEMAS, Dataset
from rowfence.tables import MappingTables, StoredTable, create_table

# Maps each table to the schema it is registered under in the source catalog.
SOURCE_SCHEMAS = {
    "audit_log": "access",
    "billing_usage": "billing",
    "list_prices": "billing",
    "table_lineage": "lineage",
    "mapping_edits": "__internal_logging",
}

MAPPING_TABLES = (*GRANT_TABLES, "workspaces_detail")


class Sandbox:
    """Three isolated catalogs in `folder` or a new scratch directory. Input data is read-only."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        cloud: str = "aws",
        folder: str | None = None,
    ):
        self.spark = spark
        self.data = Dataset(spark, data_dir)
        self.folder = folder or new_scratch_dir(spark, "sandbox")
        run_id = uuid.uuid4().hex[:12]
        source, destination, config = (
            Catalog(f"{role}_{run_id}", f"{self.folder}/{role}")
            for role in ("source", "views", "config")
        )
        self.deployment = Deployment(
            source,
            destination,
            MappingNames(config),
            cloud=cloud,
            definitions=f"{self.folder}/ddl",
        )
        self.tables = MappingTables.of(spark, self.deployment)

    def name(self, table: str) -> TableName:
        """Return the fully qualified name of a source table or, otherwise, a mapping table."""
        if table in SOURCE_SCHEMAS:
            return self.deployment.source.table(SOURCE_SCHEMAS[table], table)
        return self.deployment.mappings.qualified(table)

    def mount(self, *tables: str) -> Sandbox:
        """Register inputs in place as external tables. Use only for tables that no job modifies."""
        for table in tables:
            location = f"LOCATION {quote_string(self.data.path(table))}"
            create_table(
                self.spark, self.name(table), self.data[table].schema, location
            )
        return self

    def copy(self, table: str) -> StoredTable:
        """Create a writable copy of an input table."""
        table_copy = StoredTable(self.spark, self.name(table), TABLE_SCHEMAS[table])
        table_copy.overwrite(self.data[table])
        return table_copy

    def publish(self, *sources: str, **rules) -> Sandbox:
        """Publish views for the given source tables, with optional `PublishRules` overrides."""
        publisher = Publisher(self.spark, self.deployment.with_rules(**rules))
        for source in sources:
            publisher.publish(self.name(source))
        return self

    def view(self, source: str, reader: str | None = None) -> DataFrame:
        """Read the published view of a source table as the user `reader`."""
        return self.read(self.name(source).view(self.deployment.destination), reader)

    def read(self, view: TableName, reader: str | None = None) -> DataFrame:
        return read_view_as(self.spark, view, reader)
