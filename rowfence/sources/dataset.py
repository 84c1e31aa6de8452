"""A directory of input tables, each stored as `<name>.parquet`."""

from __future__ import annotations

import os
from dataclasses import dataclass
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from rowfence import schemas
from rowfence.access.policy import GRANT_TABLES, AccessPolicy

TABLE_SCHEMAS = {
    "workspace_listings": schemas.WORKSPACE_LISTINGS,
    "assignment_responses": schemas.ASSIGNMENT_RESPONSES,
    "workspaces_detail": schemas.AWS_REGISTRY,
    "identity_mapping": schemas.ACCOUNT_MAPPING,
    "custom_mapping": schemas.CUSTOM_MAPPING,
    "mapping_edits": schemas.MAPPING_EDITS,
    "group_members": schemas.GROUP_MEMBERS,
    "catalog_tables": schemas.CATALOG_TABLES,
    "audit_log": schemas.AUDIT_LOG,
    "billing_usage": schemas.BILLING_USAGE,
    "table_lineage": schemas.TABLE_LINEAGE,
    "list_prices": schemas.LIST_PRICES,
}

# Default reader identities for the built-in queries.
READER = "reader@corp.example"
GROUP_READER = "group.only@corp.example"
DIRECT_READER = "direct.only@corp.example"
ADMIN_READER = "chief.admin@corp.example"
UNKNOWN_READER = "nobody@corp.example"


@dataclass(frozen=True)
class Dataset:
    """Reads the tables in a directory using their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the table's absolute path, since catalogs resolve relative ones under the schema."""
        base_dir = str(self.folder).rstrip("/")
        return f"{base_dir if urlparse(base_dir).scheme else os.path.abspath(base_dir)}/{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))

    def policy(self) -> AccessPolicy:
        return AccessPolicy(*(self[table] for table in GRANT_TABLES))

    def seen_by(self, reader: str, table: str) -> DataFrame:
        """Return `table` filtered to the workspaces visible to `reader`."""
        return self.policy().restrict(self[table], reader)
