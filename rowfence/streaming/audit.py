"""Streaming jobs over audit events: a per-reader feed, sessionization, and alerts.

An event may be redelivered at any time. Duplicates have the same `event_time`, so deduplication
only needs to check the stored events for that day.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct
from pyspark.sql.types import StructType

from rowfence.access.probe import ACTIVITY, GrantLookup
from rowfence.config import TableName
from rowfence.functions.ids import WORKSPACE_KEY
from rowfence.functions.times import truncate_to_hour
from rowfence.operators.joins import Lookup, join_lookup
from rowfence.operators.timelines import assign_session_ids, build_partial_sessions
from rowfence.schemas import (
    AUDIT_LOG,
    BIGINT,
    STATUS_DENIED,
    TEXT,
    TIME,
    extend_schema,
    make_schema,
    subset_schema,
)
from rowfence.session import run_concurrently
from rowfence.streaming.job import StreamJob
from rowfence.streaming.ledger import EventTable, VersionedTable, checkpoint_with_days
from rowfence.streaming.standing import RefreshingCache, TableReader

ACTOR_EVENTS = subset_schema(AUDIT_LOG, "event_id", *ACTIVITY, "event_time")
SESSIONS = extend_schema(
    subset_schema(AUDIT_LOG, *ACTIVITY),
    session_start=TIME,
    session_end=TIME,
    events=BIGINT,
)
ALERTS = extend_schema(
    subset_schema(AUDIT_LOG, *ACTIVITY), hour_start=TIME, events=BIGINT, denied=BIGINT
)


class AuditFeed(StreamJob):
    """Appends the deduplicated events visible to `reader` to a dedicated table."""

    inputs = (AUDIT_LOG,)

    def __init__(
        self, spark: SparkSession, target: TableName, tables: TableReader, reader: str
    ):
        super().__init__(spark, target)
        self._scope = RefreshingCache.from_policy(
            tables,
            lambda policy, registry: policy.scope(reader, registry),
            "workspaces_detail",
        )
        feed_schema = StructType([*make_schema(workspace_name=TEXT), *AUDIT_LOG])
        self._feed = EventTable(spark, target, feed_schema, "event_time")

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.filter(f"{WORKSPACE_KEY} IS NOT NULL")

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        visible_events = self._scope.current().apply(batch)
        events, days = checkpoint_with_days(
            visible_events.dropDuplicates(["event_id"]), "event_time"
        )
        self._feed.append_new(events, ["event_id"], days)

    def result(self) -> DataFrame:
        return self._feed.read()

    def compact(self) -> None:
        self._feed.compact(lambda events: events)


class SessionStream(StreamJob):
    """Sessionizes events per actor in `reader`'s workspaces, splitting on inactivity over `gap`.

    New events are merged with the stored sessions rather than the stored events, so the cost does
    not grow with session length. A session that is extended or merged into another is deleted by
    writing a tombstone: a version with zero events.
    """

    inputs = (ACTOR_EVENTS,)

    def __init__(
        self,
        spark: SparkSession,
        target: TableName,
        tables: TableReader,
        reader: str,
        gap: timedelta = timedelta(minutes=30),
    ):
        super().__init__(spark, target)
        self._gap = gap
        self._visible = RefreshingCache.from_policy(
            tables, lambda policy: Lookup.of(policy.visible(reader))
        )
        event_schema = extend_schema(
            subset_schema(AUDIT_LOG, "event_id", "event_time"), batch_id=BIGINT
        )
        self._counted = EventTable(
            spark, target.suffixed("events"), event_schema, "event_time"
        )
        self._sessions = VersionedTable(
            spark,
            target,
            SESSIONS,
            [*ACTIVITY, "session_end"],
            "session_end",
            alive="events > 0",
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.dropna(subset=ACTIVITY)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        visible_events = self._visible.current().join(batch, WORKSPACE_KEY, "semi")
        events, days = checkpoint_with_days(visible_events.distinct(), "event_time")
        if not days:
            return
        processed_events = self._counted.read(days).filter(f"batch_id < {batch_id}")
        new_events = events.join(processed_events, "event_id", "anti")
        candidate_days = days.widened(before=self._gap.days + 1).onward()
        actors = Lookup.of(events.select(*ACTIVITY).distinct())
        stored_sessions = self._sessions.before(batch_id, candidate_days, among=actors)
        run_concurrently(
            self.spark,
            lambda: self._sessions.revise(
                self._changes(stored_sessions, new_events), batch_id
            ),
            lambda: self._counted.append(
                new_events.withColumn("batch_id", lit(batch_id))
            ),
        )

    def result(self) -> DataFrame:
        return self._sessions.current()

    def compact(self) -> None:
        run_concurrently(self.spark, self._counted.compact, self._sessions.compact)

    def _changes(self, stored_sessions: DataFrame, new_events: DataFrame) -> DataFrame:
        """Return the sessions containing `new_events`, plus tombstones for those they supersede."""
        new_sessions = build_partial_sessions(
            new_events, ACTIVITY, "event_time", self._gap
        )
        partial_sessions = stored_sessions.selectExpr("*", "false AS is_new").union(
            new_sessions.selectExpr("*", "true")
        )
        session_window = Window.partitionBy(*ACTIVITY, "session")
        merged_session = struct(
            F.min("session_start").over(session_window).alias("session_start"),
            F.max("session_end").over(session_window).alias("session_end"),
            F.sum("events").over(session_window).alias("events"),
            F.max("is_new").over(session_window).alias("is_new"),
        )
        return (
            assign_session_ids(partial_sessions, ACTIVITY, self._gap)
            .withColumn("whole", merged_session)
            .withColumn("is_last", expr("session_end = whole.session_end"))
            .filter("whole.is_new AND (is_last OR NOT is_new)")
            .selectExpr(
                *ACTIVITY,
                "whole.session_start",
                "session_end",
                "IF(is_last, whole.events, 0) AS events",
            )
        )


class UnentitledAlerts(StreamJob):
    """Alerts when an actor has at least `min_events` in one hour in a workspace without a grant."""

    inputs = (subset_schema(AUDIT_LOG, *ACTOR_EVENTS.names, "status_code"),)

    def __init__(
        self,
        spark: SparkSession,
        target: TableName,
        tables: TableReader,
        min_events: int = 3,
    ):
        super().__init__(spark, target)
        self._probe = RefreshingCache.from_policy(tables, GrantLookup.of)
        self._at_least = min_events
        event_schema = extend_schema(
            subset_schema(AUDIT_LOG, "event_id", *ACTIVITY, "status_code"),
            hour_start=TIME,
        )
        self._trespasses = EventTable(
            spark, target.suffixed("events"), event_schema, "hour_start"
        )
        self._alerts = VersionedTable(
            spark, target, ALERTS, [*ACTIVITY, "hour_start"], "hour_start"
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        hourly = events.dropna(subset=ACTIVITY).withColumn(
            "hour_start", truncate_to_hour("event_time")
        )
        return hourly.drop("event_time")

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        unentitled = self._probe.current().uncovered(batch.select(*ACTIVITY).distinct())
        events, days = checkpoint_with_days(
            join_lookup(batch, unentitled, ACTIVITY, "semi").distinct(), "hour_start"
        )
        if not days:
            return
        self._trespasses.append_new(events, ["event_id"], days)
        alert_keys = [*ACTIVITY, "hour_start"]
        totals = (
            self._trespasses.read(days)
            .groupBy(*alert_keys)
            .agg(
                expr("count(1) AS events"),
                expr(f"count_if(status_code = {STATUS_DENIED}) AS denied"),
            )
        )
        alerts = totals.filter(f"events >= {self._at_least}")
        self._alerts.revise(
            alerts.join(events.select(*alert_keys).distinct(), alert_keys, "semi"),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._alerts.current()

    def compact(self) -> None:
        run_concurrently(self.spark, self._trespasses.compact, self._alerts.compact)
