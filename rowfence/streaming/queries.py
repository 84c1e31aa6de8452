"""Replay each streaming job over a dataset directory, with restarts, and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowfence.jobs.sandbox import Sandbox
from rowfence.sources.dataset import READER
from rowfence.streaming.audit import AuditFeed, SessionStream, UnentitledAlerts
from rowfence.streaming.billing import GroupCostStream
from rowfence.streaming.job import replay
from rowfence.streaming.mappings import GrantStateStream, RegistryStream
from rowfence.streaming.revocations import RevocationMonitor


def stream_restricted_audit(
    spark: SparkSession, data_dir: str, reader: str = READER
) -> DataFrame:
    """Stream the audit events a business unit can access into its own table, deduplicated."""
    sandbox = Sandbox(spark, data_dir)
    job = AuditFeed(spark, sandbox.name("audit_feed"), sandbox.data, reader)
    return replay(job, sandbox.data["audit_log"])


def stream_restricted_sessions(
    spark: SparkSession, data_dir: str, reader: str = READER
) -> DataFrame:
    """Sessionize each actor's events in the workspaces a business unit can access."""
    sandbox = Sandbox(spark, data_dir)
    job = SessionStream(spark, sandbox.name("sessions"), sandbox.data, reader)
    return replay(job, sandbox.data["audit_log"])


def stream_unentitled_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an hourly alert for repeated requests in a workspace the actor is not entitled to."""
    sandbox = Sandbox(spark, data_dir)
    job = UnentitledAlerts(spark, sandbox.name("alerts"), sandbox.data)
    return replay(job, sandbox.data["audit_log"])


def stream_activity_after_revocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect identities active in a workspace in the week after their grant on it is revoked."""
    sandbox = Sandbox(spark, data_dir)
    job = RevocationMonitor(spark, sandbox.name("late_activity"), sandbox.data)
    return replay(job, sandbox.data["mapping_edits"], sandbox.data["audit_log"])


def stream_registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert raw listing lines into the registry. Late lines never overwrite newer data."""
    sandbox = Sandbox(spark, data_dir)
    return replay(
        RegistryStream(spark, sandbox.name("live_registry")),
        sandbox.data["workspace_listings"],
    )


def stream_mapping_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the state of each manual grant, handling late, duplicate and out-of-order edits."""
    sandbox = Sandbox(spark, data_dir)
    job = GrantStateStream(
        spark, sandbox.name("grant_states"), sandbox.data["custom_mapping"]
    )
    return replay(job, sandbox.data["mapping_edits"])


def stream_group_daily_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily cost totals per group, updating them as late billing records arrive."""
    sandbox = Sandbox(spark, data_dir)
    job = GroupCostStream(spark, sandbox.name("daily_costs"), sandbox.data)
    return replay(job, sandbox.data["billing_usage"])
