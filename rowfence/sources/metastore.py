"""List the schemas, tables and views in a catalog. Only metadata is read, never table data."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from rowfence.config import Catalog, TableName
from rowfence.functions.sqltext import quote_name

log = logging.getLogger(__name__)


def list_schemas(
    spark: SparkSession, catalog: Catalog, excluded: Collection[str] = ()
) -> list[str]:
    """List the catalog's schemas except `excluded`, matched case-insensitively as in Spark."""
    rows = spark.sql(f"SHOW SCHEMAS IN {quote_name(catalog.spark_catalog)}").collect()
    names = [row[0].strip("`") for row in rows]
    prefix = catalog.schema_prefix
    catalog_schemas = [
        name.removeprefix(prefix) for name in names if name.startswith(prefix)
    ]
    excluded_lower = {name.lower() for name in excluded}
    return sorted(
        name for name in catalog_schemas if name.lower() not in excluded_lower
    )


def list_tables(
    spark: SparkSession, catalog: Catalog, excluded: Collection[str] = ()
) -> list[TableName]:
    """List the catalog's persistent tables and views, skipping the `excluded` schemas."""
    return _list_objects(spark, "TABLES", catalog, excluded)


def list_views(
    spark: SparkSession, catalog: Catalog, excluded: Collection[str] = ()
) -> list[TableName]:
    """List the catalog's persistent views, skipping the `excluded` schemas."""
    return _list_objects(spark, "VIEWS", catalog, excluded)


def get_table_schema(spark: SparkSession, table: TableName) -> StructType | None:
    """Return a table's schema, or None if it cannot be resolved (e.g. a view on a dropped table)."""
    try:
        return spark.table(table.sql).schema
    except AnalysisException as error:
        log.warning(
            "Cannot read the columns of %s: %s", table.sql, error.getCondition()
        )
        return None


def _list_objects(
    spark: SparkSession, object_type: str, catalog: Catalog, excluded: Collection[str]
) -> list[TableName]:
    tables = []
    for schema in list_schemas(spark, catalog, excluded):
        rows = spark.sql(
            f"SHOW {object_type} IN {catalog.schema_sql(schema)}"
        ).collect()
        names = sorted(name for _, name, is_temporary in rows if not is_temporary)
        tables += [catalog.table(schema, name) for name in names]
    return tables
