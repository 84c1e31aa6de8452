"""Publish dry runs and audits, based on a listing of a metastore's tables and columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, concat, lit, transform, when

from rowfence.access.names import COLLISION_PREFIX, NAME_COLUMN
from rowfence.config import VIEW_PREFIX, Deployment
from rowfence.functions.ids import WORKSPACE_KEY
from rowfence.functions.text import ascii_lower
from rowfence.operators.joins import join_lookup

RESTRICTED = "restricted"
PASSTHROUGH = "passthrough"
DENIED = "denied"
UNREADABLE = "unreadable"

# A column whose name contains this substring may be a workspace key with a nonstandard name.
KEY_HINT = "workspace"

_VIEW_KEYS = ["table_schema", "view_name"]


def source_tables(listing: DataFrame, deployment: Deployment) -> DataFrame:
    """Return each source table in scope for publishing, with its `view_name` and `view_kind`."""
    rules = deployment.rules
    is_skipped = col("table_schema").isin(*rules.skipped_schemas)
    in_scope = (col("table_catalog") == deployment.source.name) & ~is_skipped
    has_key = _has_column(WORKSPACE_KEY, rules.ignore_key_case)
    view_kind = (
        when(col("column_names").isNull(), UNREADABLE)
        .when(has_key, RESTRICTED)
        .otherwise(DENIED if rules.deny_unscoped else PASSTHROUGH)
    )
    tables = listing.filter(in_scope).select(
        "table_schema", "table_name", "column_names"
    )
    return tables.distinct().withColumns(
        {"view_name": concat(lit(VIEW_PREFIX), "table_name"), "view_kind": view_kind}
    )


def published_views(listing: DataFrame, deployment: Deployment) -> DataFrame:
    """Return (table_schema, view_name, view_columns) for each object in the destination catalog."""
    views = listing.filter(col("table_catalog") == deployment.destination.name)
    return views.selectExpr(
        "table_schema", "table_name AS view_name", "column_names AS view_columns"
    ).distinct()


def plan_views(listing: DataFrame, deployment: Deployment) -> DataFrame:
    """Return the views a publish would create, flagging column name collisions and new schemas."""
    schemas = published_views(listing, deployment).selectExpr(
        "table_schema", "true AS present"
    )
    tables = join_lookup(
        source_tables(listing, deployment), schemas.distinct(), "table_schema", "left"
    )
    has_collision = (col("view_kind") == RESTRICTED) & _has_column(
        NAME_COLUMN, ignore_case=True
    )
    return tables.select(
        "table_schema",
        "table_name",
        "view_name",
        "view_kind",
        has_collision.alias("name_clash"),
        col("present").isNull().alias("new_schema"),
    )


def unfiltered_tables(listing: DataFrame, deployment: Deployment) -> DataFrame:
    """Return tables that would have no row filter, with any columns that may be workspace keys."""
    tables = source_tables(listing, deployment).filter(col("view_kind") == PASSTHROUGH)
    views = published_views(listing, deployment).selectExpr(
        *_VIEW_KEYS, "true AS present"
    )
    possible_keys = F.filter(
        "column_names", lambda name: ascii_lower(name).contains(KEY_HINT)
    )
    return tables.join(views, _VIEW_KEYS, "left").select(
        "table_schema",
        "table_name",
        possible_keys.alias("suspect_columns"),
        col("present").isNotNull().alias("published"),
    )


def detect_view_drift(listing: DataFrame, deployment: Deployment) -> DataFrame:
    """Compare the published views with those expected from the current source tables.

    `status` is 'missing', 'stale', 'unreadable', 'current' or 'drifted'. For the last two,
    `hidden_columns` lists the view's missing columns and `obsolete_columns` its unexpected ones.
    """
    has_collision = _has_column(NAME_COLUMN, ignore_case=True)
    expected = (
        source_tables(listing, deployment)
        .withColumn("name_clash", has_collision)
        .selectExpr(
            *_VIEW_KEYS,
            "true AS wanted",
            f"""CASE WHEN view_kind <> '{RESTRICTED}' THEN column_names
                 WHEN name_clash THEN array_prepend(column_names, '{COLLISION_PREFIX}{NAME_COLUMN}')
                 ELSE array_prepend(column_names, '{NAME_COLUMN}') END AS wanted_columns""",
            "view_kind",
        )
        .filter(f"view_kind <> '{DENIED}'")
    )
    existing = published_views(listing, deployment).withColumn("present", lit(True))
    return expected.join(existing, _VIEW_KEYS, "full").selectExpr(
        *_VIEW_KEYS,
        """CASE WHEN present IS NULL THEN 'missing'
                WHEN wanted IS NULL THEN 'stale'
                WHEN wanted_columns IS NULL OR view_columns IS NULL THEN 'unreadable'
                WHEN wanted_columns = view_columns THEN 'current'
                ELSE 'drifted' END AS status""",
        "array_sort(array_compact(array_except(wanted_columns, view_columns))) AS hidden_columns",
        "array_sort(array_compact(array_except(view_columns, wanted_columns))) AS obsolete_columns",
    )


def _has_column(name: str, ignore_case: bool) -> Column:
    columns = (
        transform("column_names", ascii_lower) if ignore_case else col("column_names")
    )
    return array_contains(columns, name).eqNullSafe(True)
