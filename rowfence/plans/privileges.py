"""Plan the catalogs, owners and privileges that restrict data access to the published views.

Open-source Spark has no statements for any of these; they belong to an external governance layer.
This module generates an ordered SQL script for that layer, using the same schema and view names
as the publish job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    format_string,
    inline,
    lit,
    replace,
    struct,
)

from rowfence.config import Catalog, Deployment
from rowfence.functions.sqltext import quote_name, quote_string
from rowfence.plans.catalog import (
    PASSTHROUGH,
    RESTRICTED,
    published_views,
    source_tables,
)

# Execution order of the statements. Statements within a step are independent of each other.
CREATE_CATALOG, CREATE_SCHEMA, SET_OWNER, GRANT_USAGE, GRANT_SELECT, REVOKE_SELECT = (
    range(1, 7)
)

# SQL template for each step, formatted with the securable type, securable name and principal.
_STATEMENTS = {
    CREATE_CATALOG: "CREATE %s IF NOT EXISTS %s",
    CREATE_SCHEMA: "CREATE %s IF NOT EXISTS %s",
    SET_OWNER: "ALTER %s %s OWNER TO %s",
    GRANT_USAGE: "GRANT USAGE ON %s %s TO %s",
    GRANT_SELECT: "GRANT SELECT ON %s %s TO %s",
    REVOKE_SELECT: "REVOKE SELECT ON %s %s FROM %s",
}


def privilege_script(
    listing: DataFrame, deployment: Deployment, grantee: str
) -> DataFrame:
    """Return a deployment's script as (step, securable_type, securable, principal, statement).

    The script creates the configuration and destination catalogs and sets their owners. It grants
    the group `grantee` USAGE on the destination schemas and SELECT on each view that a publish
    would create, and revokes SELECT on everything else in the destination. Nothing is granted on
    the source or configuration schemas. Every statement is idempotent.
    """
    destination = deployment.destination
    planned = source_tables(listing, deployment).filter(
        col("view_kind").isin(RESTRICTED, PASSTHROUGH)
    )
    stale = published_views(listing, deployment).join(
        planned, ["table_schema", "view_name"], "anti"
    )
    schema = _schema_name(destination, col("table_schema"))
    view = concat_ws(".", schema, _quote_name_parts(col("view_name")))

    config = deployment.mappings
    setup_steps = [
        *_catalog_steps(config.catalog),
        *_schema_steps(config.catalog, lit(config.schema)),
        *_catalog_steps(destination),
        _step(
            GRANT_USAGE, "CATALOG", lit(quote_name(destination.spark_catalog)), grantee
        ),
    ]
    schema_steps = [
        *_schema_steps(destination, col("table_schema")),
        _step(GRANT_USAGE, "SCHEMA", schema, grantee),
    ]
    return (
        listing.sparkSession.range(1, numPartitions=1)
        .select(inline(array(*setup_steps)))
        .union(
            planned.select("table_schema")
            .distinct()
            .select(inline(array(*schema_steps)))
        )
        .union(
            planned.select(inline(array(_step(GRANT_SELECT, "VIEW", view, grantee))))
        )
        .union(stale.select(inline(array(_step(REVOKE_SELECT, "VIEW", view, grantee)))))
    )


def _catalog_steps(catalog: Catalog) -> list[Column]:
    """Return a catalog's setup steps; empty if it is just a schema prefix in the session catalog."""
    if not catalog.native:
        return []
    name = lit(quote_name(catalog.name))
    location_sql = (
        f" MANAGED LOCATION {quote_string(catalog.location)}"
        if catalog.location
        else ""
    )
    create_step = _step(CREATE_CATALOG, "CATALOG", name, suffix=location_sql)
    return [create_step, *_owner_steps("CATALOG", name, catalog.owner)]


def _schema_steps(catalog: Catalog, schema: Column) -> list[Column]:
    name = _schema_name(catalog, schema)
    return [
        _step(CREATE_SCHEMA, "SCHEMA", name),
        *_owner_steps("SCHEMA", name, catalog.owner),
    ]


def _schema_name(catalog: Catalog, schema: Column) -> Column:
    return _quote_name_parts(
        lit(catalog.spark_catalog), concat(lit(catalog.schema_prefix), schema)
    )


def _owner_steps(securable_type: str, name: Column, owner: str | None) -> list[Column]:
    return [] if owner is None else [_step(SET_OWNER, securable_type, name, owner)]


def _step(
    step: int,
    securable_type: str,
    name: Column,
    principal: str | None = None,
    suffix: str = "",
) -> Column:
    grantee = lit(quote_name(principal or ""))
    statement = format_string(_STATEMENTS[step], lit(securable_type), name, grantee)
    return struct(
        lit(step).alias("step"),
        lit(securable_type).alias("securable_type"),
        name.alias("securable"),
        lit(principal).cast("string").alias("principal"),
        concat(statement, lit(suffix)).alias("statement"),
    )


def _quote_name_parts(*parts: Column) -> Column:
    """Quote and join identifier parts; the Column equivalent of `quote_name`."""
    backtick = lit("`")
    escaped = [
        concat(backtick, replace(part, backtick, lit("``")), backtick) for part in parts
    ]
    return concat_ws(".", *escaped)
