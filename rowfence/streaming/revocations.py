"""Join the stream of grant revocations with the stream of audit events."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr

from rowfence.access.probe import ACTIVITY, MembershipIndex, GrantLookup
from rowfence.config import TableName
from rowfence.functions.ids import WORKSPACE_KEY, bigint_sql
from rowfence.functions.times import interval_sql, time_bucket
from rowfence.jobs.custom_mapping import IS_REMOVE
from rowfence.operators.joins import join_lookup, build_lookups
from rowfence.operators.materialize import checkpointed, observed
from rowfence.schemas import BIGINT, MAPPING_EDITS, TEXT, TIME, make_schema
from rowfence.session import run_concurrently
from rowfence.sources.assignments import GRANT_KEYS
from rowfence.streaming.audit import ACTOR_EVENTS
from rowfence.streaming.job import StreamJob
from rowfence.streaming.ledger import DaySet, EventTable, checkpoint_with_days
from rowfence.streaming.standing import RefreshingCache, TableReader

REVOCATIONS = make_schema(
    edit_id=BIGINT, workspace_id=BIGINT, identity_name=TEXT, edited_at=TIME
)
MATCHES = make_schema(
    edit_id=BIGINT,
    event_id=BIGINT,
    workspace_id=BIGINT,
    identity_name=TEXT,
    actor_name=TEXT,
    edited_at=TIME,
    event_time=TIME,
)


class RevocationMonitor(StreamJob):
    """Detects events from a revoked identity or its members in the `watch_days` after revocation.

    Both streams are stored in append-only tables without deduplication. Each batch joins its new
    events, plus stored events from workspaces with new revocations, to the revocations in the
    relevant date range, so either side may arrive first. Only new matches are appended.
    """

    inputs = (MAPPING_EDITS, ACTOR_EVENTS)

    def __init__(
        self,
        spark: SparkSession,
        target: TableName,
        tables: TableReader,
        watch_days: int = 7,
    ):
        super().__init__(spark, target)
        self._watch = timedelta(days=watch_days)
        self._directory = RefreshingCache(tables, MembershipIndex, "group_members")
        self._revocations = EventTable(
            spark, target.suffixed("revocations"), REVOCATIONS, "edited_at"
        )
        self._events = EventTable(
            spark, target.suffixed("events"), ACTOR_EVENTS, "event_time"
        )
        self._matches = EventTable(spark, target, MATCHES, "event_time")

    def prepare(self, edits_df: DataFrame, events_df: DataFrame) -> DataFrame:
        revocations_df = edits_df.filter(IS_REMOVE).selectExpr(
            "edit_id",
            f"{bigint_sql(WORKSPACE_KEY)} AS {WORKSPACE_KEY}",
            "identity_name",
            "edited_at",
        )
        return revocations_df.dropna().unionByName(
            events_df.dropna(), allowMissingColumns=True
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        events_df = batch_df.filter("event_id IS NOT NULL").select(*ACTOR_EVENTS.names)
        observed_df, observation = observed(
            batch_df, days="collect_set(CAST(event_time AS DATE))"
        )
        revocations_df, edit_days = checkpoint_with_days(
            observed_df.filter("edit_id IS NOT NULL").select(*REVOCATIONS.names),
            "edited_at",
        )
        event_days = DaySet(observation.get["days"])
        window_days = edit_days.widened(after=self._watch.days)
        # Match before appending, so the batch is not read back from the state tables.
        matches_df = self._match(
            _union_with_new_flag(
                revocations_df,
                self._revocations.read(event_days.widened(before=self._watch.days)),
            ),
            _union_with_new_flag(events_df, self._events.read(window_days)),
        )
        match_days = event_days | window_days
        run_concurrently(
            self.spark,
            lambda: self._revocations.append(revocations_df),
            lambda: self._events.append(events_df),
            lambda: self._matches.append_new(
                matches_df, ["edit_id", "event_id"], match_days
            ),
        )

    def result(self) -> DataFrame:
        return self._matches.read()

    def compact(self) -> None:
        tables = (self._revocations, self._events, self._matches)
        run_concurrently(self.spark, *(table.compact for table in tables))

    def close_before(self, cutoff: date) -> None:
        """Expire old events. Call only when no revocation before `cutoff` can still arrive."""
        self._events.forget_months_before(cutoff)

    def _match(self, revocations_df: DataFrame, events_df: DataFrame) -> DataFrame:
        """Join on workspace, actor and time bucket, then filter on the exact timestamps.

        Each bucket is as long as the monitoring window. Events are scanned once, and those within
        the overall range of their workspace's windows are checkpointed. Revoked groups are expanded
        only to members that have such events.
        """
        window_end = f"edited_at + {interval_sql(self._watch)}"
        bounds_df = revocations_df.groupBy(WORKSPACE_KEY).agg(
            expr("min(edited_at) AS first_edit"),
            expr("min(edited_at) FILTER (WHERE is_new) AS first_new_edit"),
            expr(f"max({window_end}) AS last_end"),
        )
        grants, workspace_bounds = build_lookups(
            revocations_df.select(*GRANT_KEYS).distinct(), bounds_df
        )
        in_bounds = "event_time > IF(is_new, first_edit, first_new_edit) AND event_time <= last_end"
        bounded_events_df = workspace_bounds.join(events_df, WORKSPACE_KEY).filter(
            in_bounds
        )
        events_df, _ = checkpointed(bounded_events_df.select(*ACTOR_EVENTS.names))
        grant_lookup = GrantLookup(grants, self._directory.current())
        actor_grants_df = grant_lookup.covering(events_df.select(*ACTIVITY).distinct())
        bucket = time_bucket("edited_at", self._watch)
        actor_revocations_df = actor_grants_df.join(
            revocations_df.drop("is_new").distinct(), list(GRANT_KEYS)
        )
        candidates_df = join_lookup(
            events_df.withColumn("slot", time_bucket("event_time", self._watch)),
            actor_revocations_df.withColumn("slot", explode(array(bucket, bucket + 1))),
            [*ACTIVITY, "slot"],
        )
        matches_df = candidates_df.filter(
            f"event_time > edited_at AND event_time <= {window_end}"
        )
        return matches_df.select(*MATCHES.names).distinct()


def _union_with_new_flag(new_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Union both DataFrames, adding an `is_new` flag that is true for rows from `new_df`."""
    return new_df.selectExpr("*", "true AS is_new").union(
        stored_df.selectExpr("*", "false")
    )
