"""Persist a deployment's table and view definitions between runs without a metastore.

Each run replays the saved DDL into its session catalog on start and saves the current DDL on exit.
A killed run saves nothing, so the next run sees the tables as they were before the killed run.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from rowfence.config import Catalog, Deployment, TableName
from rowfence.functions.sqltext import quote_string
from rowfence.sources.metastore import list_schemas, list_tables
from rowfence.tables import PartitionedTable, describe_table
from rowfence.versions import VersionedFolders


@contextmanager
def separate_run(spark: SparkSession, deployment: Deployment) -> Iterator[None]:
    """Restore the catalogs from `deployment.definitions` on entry and save any changes on exit.

    Runs must not overlap. Catalog names may differ from those used in the previous run.
    """
    catalogs = (deployment.source, deployment.mappings.catalog, deployment.destination)
    persisted_catalogs = {
        f"<catalog {i}>": catalog
        for i, catalog in enumerate(catalogs)
        if not catalog.native
    }
    last_run, saved_ddl = _load_latest_definitions(spark, deployment.definitions)
    for statement in saved_ddl:
        for placeholder, catalog in persisted_catalogs.items():
            statement = statement.replace(placeholder, catalog.schema_prefix)
        spark.sql(statement)
    try:
        yield
    finally:
        current_ddl = [
            statement
            for catalog in persisted_catalogs.values()
            for statement in _generate_catalog_ddl(spark, catalog)
        ]
        for placeholder, catalog in persisted_catalogs.items():
            current_ddl = [
                statement.replace(catalog.schema_prefix, placeholder)
                for statement in current_ddl
            ]
        if current_ddl != saved_ddl:
            definitions_df = spark.createDataFrame(
                pa.table({"run": [last_run + 1], "statements": [current_ddl]})
            )
            definitions_df.write.parquet(deployment.definitions, mode="append")


def _load_latest_definitions(spark: SparkSession, path: str) -> tuple[int, list[str]]:
    try:
        runs_df = spark.read.schema("run long, statements array<string>").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, []
    return runs_df.orderBy("run", ascending=False).first() or (0, [])


def _generate_catalog_ddl(spark: SparkSession, catalog: Catalog) -> Iterator[str]:
    """Yield idempotent DDL that registers a catalog's schemas, tables and views."""
    for schema in map(catalog.schema_sql, list_schemas(spark, catalog)):
        metadata = spark.catalog.getDatabase(schema)
        comment = quote_string(metadata.description)
        location = quote_string(unquote(metadata.locationUri))
        yield f"CREATE SCHEMA IF NOT EXISTS {schema} COMMENT {comment} LOCATION {location}"
    metadata_by_table = {
        name: describe_table(spark, name) for name in list_tables(spark, catalog)
    }
    for name, metadata in sorted(
        metadata_by_table.items(), key=lambda entry: entry[1]["type"] == "VIEW"
    ):
        command, object_type, definition = (
            spark.sql(f"SHOW CREATE TABLE {name.sql}").first()[0].split(" ", 2)
        )
        if metadata["type"] == "MANAGED":
            definition += f" LOCATION {quote_string(metadata['location'])}"
        yield f"{command} {object_type} IF NOT EXISTS {definition}"
        if metadata.get("partition_columns"):
            yield from _generate_partition_ddl(spark, name, metadata["location"])


def _generate_partition_ddl(
    spark: SparkSession, name: TableName, location: str
) -> Iterator[str]:
    if VersionedFolders.name_of(location) is None:
        yield f"REPAIR TABLE {name.sql}"
        return
    table = PartitionedTable(spark, name, spark.table(name.sql).schema)
    for partition_spec, path in table.locations().items():
        yield f"ALTER TABLE {name.sql} ADD IF NOT EXISTS {partition_spec} LOCATION {quote_string(path)}"
