"""Materialized extract of the audit events visible to a reader, for tools that cannot use views."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import BooleanType

from rowfence import schemas
from rowfence.access.policy import AccessPolicy
from rowfence.config import TableName
from rowfence.functions.ids import WORKSPACE_KEY
from rowfence.functions.sqltext import quote_timestamp
from rowfence.operators.joins import Lookup
from rowfence.operators.materialize import written
from rowfence.session import run_concurrently
from rowfence.tables import PartitionedTable, StoredTable

log = logging.getLogger(__name__)

_BUCKETED_EVENTS_SCHEMA = schemas.extend_schema(
    schemas.AUDIT_LOG, bucket=schemas.BIGINT
)
_EXTRACTED_WORKSPACES_SCHEMA = schemas.make_schema(
    workspace_id=schemas.BIGINT, complete=BooleanType()
)


class AuditExtract:
    """Maintains table `name` as a deduplicated copy of the audit events visible to the reader.

    Events are hash-partitioned by workspace into `buckets`, so revoking a workspace rewrites only
    its bucket. Replaced files are deleted immediately if this process wrote them. Files from
    earlier runs are reported in a warning and in `leftovers` for the deployment to clean up.

    A state table tracks the workspaces that may have events in the extract and flags those whose
    history is `complete`. A workspace is recorded as incomplete before its history is backfilled or
    deleted, so the next refresh retries any interrupted work using the grants in effect then.
    """

    def __init__(
        self, spark: SparkSession, name: TableName, reader: str, buckets: int = 32
    ):
        self.reader = reader
        self.leftovers: list[str] = []
        self._bucket = f"pmod(xxhash64({WORKSPACE_KEY}), {buckets})"
        self._events = PartitionedTable(spark, name, _BUCKETED_EVENTS_SCHEMA)
        self._held = StoredTable(
            spark, name.suffixed("workspaces"), _EXTRACTED_WORKSPACES_SCHEMA
        )
        self._held.create_if_absent()

    def read(self) -> DataFrame:
        return _events(self._events.read())

    def rebuild(self, audit_log: DataFrame, policy: AccessPolicy) -> None:
        """Overwrite the extract with all events in `audit_log` that are visible to the reader."""
        with self._moving_to(policy) as workspaces:
            visible_events = workspaces.join(audit_log, WORKSPACE_KEY).filter("visible")
            self._replace(self._filed(visible_events.dropDuplicates(["event_id"])))

    def refresh(
        self, audit_log: DataFrame, policy: AccessPolicy, since: datetime
    ) -> DataFrame:
        """Apply new events and grant changes, and return (event_id, workspace_id, change_kind).

        The last rebuild or refresh must have processed every event ingested before `since`.
        `change_kind` is 'append' for an event ingested since then, 'backfill' for an older event in
        a newly granted workspace, or 'delete' for an event in a revoked workspace. Older events are
        scanned only if a workspace was newly granted.
        """
        is_recent = f"ingested_at >= {quote_timestamp(since)}"
        existing = self._events.read()
        with self._moving_to(policy) as workspaces:

            def get_candidates(events: DataFrame) -> DataFrame:
                scanned = (
                    events if workspaces.figures["gained"] else events.filter(is_recent)
                )
                needs_sync = f"visible AND (NOT complete OR {is_recent})"
                return _events(
                    workspaces.join(scanned, WORKSPACE_KEY).filter(needs_sync)
                )

            missing = (
                get_candidates(audit_log)
                .distinct()
                .join(get_candidates(existing), "event_id", "anti")
            )
            with_access = workspaces.join(existing, WORKSPACE_KEY)
            revoked = with_access.filter(
                "NOT visible" if workspaces.figures["lost"] else "false"
            )
            (additions, _), (deletions, metrics) = run_concurrently(
                existing.sparkSession,
                partial(written, missing),
                partial(
                    written,
                    revoked["event_id", WORKSPACE_KEY, "bucket"],
                    buckets="collect_set(bucket)",
                ),
            )
            if stale_buckets := metrics["buckets"]:
                self._replace(
                    with_access.filter(
                        col("bucket").isin(stale_buckets) & with_access.visible
                    ),
                    stale_buckets,
                )
            self._events.append(self._filed(additions))

        change_kind = f"IF({is_recent}, 'append', 'backfill') AS change_kind"
        deleted = deletions.selectExpr("event_id", WORKSPACE_KEY, "'delete'")
        return additions.selectExpr("event_id", WORKSPACE_KEY, change_kind).union(
            deleted
        )

    def _filed(self, events: DataFrame) -> DataFrame:
        bucketed = _events(events).withColumn("bucket", expr(self._bucket))
        return bucketed.hint("rebalance", "bucket")

    def _replace(self, events: DataFrame, buckets: list[int] | None = None) -> None:
        self._events.replace(events, buckets)
        self.leftovers = self._events.discard_replaced()
        if self.leftovers:
            log.warning(
                "Replaced folders may still hold revoked events: %s", self.leftovers
            )

    @contextmanager
    def _moving_to(self, policy: AccessPolicy) -> Iterator[Lookup]:
        """Yield a (workspace_id, visible, complete) lookup, saving state before and after a write."""
        visible = policy.visible(self.reader).selectExpr(
            WORKSPACE_KEY, "false AS complete", "true AS visible"
        )
        workspaces = Lookup.of(
            visible.union(self._held.read().selectExpr("*", "false"))
            .groupBy(WORKSPACE_KEY)
            .agg(
                expr("any(visible) AS visible"),
                expr("any(complete) IS TRUE AS complete"),
            ),
            gained="count_if(visible AND NOT complete)",
            lost="count_if(NOT visible)",
        )
        access_changed = workspaces.figures["gained"] or workspaces.figures["lost"]
        if access_changed:
            self._record(workspaces.rows, complete="visible AND complete")
        yield workspaces
        if access_changed:
            self._record(workspaces.rows.filter("visible"), complete="visible")

    def _record(self, workspaces: DataFrame, complete: str) -> None:
        self._held.overwrite(
            workspaces.selectExpr(WORKSPACE_KEY, f"{complete} AS complete")
        )


def _events(df: DataFrame) -> DataFrame:
    return df.select(*schemas.AUDIT_LOG.names)
