"""Predefined queries on the mappings and published views, run against a directory of tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from rowfence.access.names import get_latest_registrations
from rowfence.access.policy import (
    GRANT_TABLES,
    combine_entitlements,
    get_reader_identities,
    count_rows_per_workspace,
)
from rowfence.access.variants import filter_granted_at_event_time, get_workspace_admins
from rowfence.functions.ids import WORKSPACE_KEY
from rowfence.jobs.custom_mapping import apply_edits
from rowfence.jobs.sandbox import MAPPING_TABLES, Sandbox
from rowfence.operators.joins import join_lookup
from rowfence.sources.dataset import (
    ADMIN_READER,
    DIRECT_READER,
    GROUP_READER,
    READER,
    UNKNOWN_READER,
    Dataset,
)


def latest_workspace_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the current name of every registered workspace."""
    return get_latest_registrations(Dataset(spark, data_dir)["workspaces_detail"])


def combined_entitlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the account and custom mappings, normalizing their key types."""
    dataset = Dataset(spark, data_dir)
    return combine_entitlements(dataset["identity_mapping"], dataset["custom_mapping"])


def visible_workspaces(
    spark: SparkSession, data_dir: str, reader: str = READER
) -> DataFrame:
    """List the workspaces visible to `reader` and how each is granted."""
    dataset = Dataset(spark, data_dir)
    return dataset.policy().explain_visible(reader, dataset["workspaces_detail"])


def restricted_audit_view(
    spark: SparkSession, data_dir: str, reader: str = READER
) -> DataFrame:
    """Publish the audit log (bigint workspace key) and read it as `reader`."""
    return _publish_and_read(spark, data_dir, "audit_log", reader)


def restricted_billing_view(
    spark: SparkSession, data_dir: str, reader: str = READER
) -> DataFrame:
    """Publish the usage records (string workspace key) and read them as `reader`."""
    return _publish_and_read(spark, data_dir, "billing_usage", reader)


def restricted_lineage_view(
    spark: SparkSession, data_dir: str, reader: str = READER
) -> DataFrame:
    """Publish the lineage table, which already has `workspace_name`, and read it as `reader`."""
    return _publish_and_read(spark, data_dir, "table_lineage", reader)


def passthrough_prices_view(
    spark: SparkSession, data_dir: str, reader: str = UNKNOWN_READER
) -> DataFrame:
    """Publish and read the prices, which have no workspace key and are therefore unfiltered."""
    sandbox = Sandbox(spark, data_dir).mount("list_prices").publish("list_prices")
    return sandbox.view("list_prices", reader)


def one_view_many_readers(
    spark: SparkSession,
    data_dir: str,
    readers: Sequence[str] = (
        READER,
        GROUP_READER,
        DIRECT_READER,
        ADMIN_READER,
        UNKNOWN_READER,
    ),
) -> DataFrame:
    """Publish the audit log once and summarize the rows visible to each of `readers`."""
    sandbox = (
        Sandbox(spark, data_dir).mount("audit_log", *GRANT_TABLES).publish("audit_log")
    )

    def summarize_view(reader: str) -> DataFrame:
        return sandbox.view("audit_log", reader).agg(
            lit(reader).alias("reader_name"),
            expr("count(1) AS visible_rows"),
            expr(f"count(DISTINCT {WORKSPACE_KEY}) AS workspaces"),
            expr("max(event_time) AS last_event_time"),
        )

    return reduce(DataFrame.union, map(summarize_view, readers))


def view_follows_mapping_edits(
    spark: SparkSession, data_dir: str, reader: str = READER
) -> DataFrame:
    """Count visible events per workspace before and after mapping edits, without republishing."""
    sandbox = Sandbox(spark, data_dir).mount(
        "audit_log", "identity_mapping", "group_members"
    )
    custom_mapping = sandbox.copy("custom_mapping")
    sandbox.publish("audit_log")
    before = count_rows_per_workspace(
        sandbox.view("audit_log", reader), "rows_before"
    ).checkpoint()
    apply_edits(custom_mapping, sandbox.data["mapping_edits"])
    after = count_rows_per_workspace(sandbox.view("audit_log", reader), "rows_after")
    return before.join(after, WORKSPACE_KEY, "full").fillna(0)


def admin_bypass_view(
    spark: SparkSession,
    data_dir: str,
    readers: Sequence[str] = (ADMIN_READER, READER),
    admin_group: str = "admins",
) -> DataFrame:
    """Publish the audit log with admin bypass enabled and flag the access it adds per reader."""
    sandbox = Sandbox(spark, data_dir).mount("audit_log", *GRANT_TABLES)
    sandbox.publish("audit_log", admin_group=admin_group)
    policy = sandbox.data.policy()

    def summarize_workspaces(reader: str) -> DataFrame:
        granted = policy.visible(reader).withColumn("granted", lit(True))
        event_counts = count_rows_per_workspace(
            sandbox.view("audit_log", reader), "event_rows"
        )
        return event_counts.join(granted, WORKSPACE_KEY, "left").select(
            lit(reader).alias("reader_name"),
            WORKSPACE_KEY,
            "event_rows",
            expr("granted IS NULL AS by_bypass"),
        )

    return reduce(DataFrame.union, map(summarize_workspaces, readers))


def admin_permission_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visible audit rows per reader and workspace if only workspace admins had access."""
    dataset = Dataset(spark, data_dir)
    admins = get_workspace_admins(dataset["identity_mapping"], dataset["group_members"])
    with_counts = join_lookup(
        admins,
        count_rows_per_workspace(dataset["audit_log"], "rows"),
        WORKSPACE_KEY,
        "left",
    )
    return with_counts.selectExpr(
        "reader_name", WORKSPACE_KEY, "direct", "coalesce(rows, 0) AS visible_rows"
    )


def point_in_time_audit_view(
    spark: SparkSession, data_dir: str, reader: str = READER
) -> DataFrame:
    """Return audit events from workspaces that `reader` was assigned to at event time."""
    dataset = Dataset(spark, data_dir)
    events = dataset["audit_log"].select("event_id", WORKSPACE_KEY, "event_time")
    identities = get_reader_identities(reader, dataset["group_members"])
    return filter_granted_at_event_time(
        events, identities, dataset["assignment_responses"], dataset["identity_mapping"]
    ).distinct()


def _publish_and_read(
    spark: SparkSession, data_dir: str, source_table: str, reader: str
) -> DataFrame:
    sandbox = Sandbox(spark, data_dir).mount(source_table, *MAPPING_TABLES)
    return sandbox.publish(source_table).view(source_table, reader)
