"""Predefined dry-run and audit queries over the `catalog_tables` listing in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowfence.config import Catalog, Deployment, MappingNames
from rowfence.plans.catalog import plan_views, unfiltered_tables, detect_view_drift
from rowfence.plans.privileges import privilege_script
from rowfence.sources.dataset import Dataset

DEFAULT_DEPLOYMENT = Deployment()
ADMIN_OWNED_DEPLOYMENT = Deployment(
    destination=Catalog(DEFAULT_DEPLOYMENT.destination.name, owner="admins"),
    mappings=MappingNames(
        Catalog(DEFAULT_DEPLOYMENT.mappings.catalog.name, owner="admins")
    ),
)


def plan_catalog_views(
    spark: SparkSession, data_dir: str, deployment: Deployment = DEFAULT_DEPLOYMENT
) -> DataFrame:
    """List the views and schemas that a publish would create."""
    return plan_views(Dataset(spark, data_dir)["catalog_tables"], deployment)


def fail_open_tables(
    spark: SparkSession, data_dir: str, deployment: Deployment = DEFAULT_DEPLOYMENT
) -> DataFrame:
    """List tables published without a row filter, flagging columns that resemble the key."""
    return unfiltered_tables(Dataset(spark, data_dir)["catalog_tables"], deployment)


def published_view_drift(
    spark: SparkSession, data_dir: str, deployment: Deployment = DEFAULT_DEPLOYMENT
) -> DataFrame:
    """Find views that are missing, stale, or pinned to an outdated schema."""
    return detect_view_drift(Dataset(spark, data_dir)["catalog_tables"], deployment)


def provision_catalog_privileges(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment = ADMIN_OWNED_DEPLOYMENT,
    grantee: str = "account users",
) -> DataFrame:
    """Build the script that creates the catalogs, sets owners and grants `grantee` view access."""
    return privilege_script(
        Dataset(spark, data_dir)["catalog_tables"], deployment, grantee
    )
