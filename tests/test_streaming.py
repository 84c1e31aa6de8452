"""Tests for streaming jobs with out-of-order input, duplicate delivery and failed batches."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from rowfence.jobs.sandbox import Sandbox
from rowfence.sources.dataset import READER
from rowfence.streaming import expected_sql
from rowfence.streaming.audit import (
    ACTOR_EVENTS,
    AuditFeed,
    SessionStream,
    UnentitledAlerts,
)
from rowfence.streaming.billing import GroupCostStream
from rowfence.streaming.job import replay
from rowfence.streaming.ledger import DaySet, UpsertTable, EventTable
from rowfence.streaming.mappings import GrantStateStream, RegistryStream
from rowfence.streaming.revocations import RevocationMonitor
from rowfence.streaming.standing import CatalogTables
from tests.compare import assert_matches_sql, assert_rows_equal, get_physical_plan

# Expected SQL name -> (job class, factory for extra constructor arguments, source tables).
JOBS = {
    "STREAM_RESTRICTED_AUDIT": (AuditFeed, lambda data: [data, READER], ["audit_log"]),
    "STREAM_RESTRICTED_SESSIONS": (
        SessionStream,
        lambda data: [data, READER],
        ["audit_log"],
    ),
    "STREAM_UNENTITLED_ALERTS": (UnentitledAlerts, lambda data: [data], ["audit_log"]),
    "STREAM_GROUP_DAILY_COST": (
        GroupCostStream,
        lambda data: [data],
        ["billing_usage"],
    ),
    "STREAM_REGISTRY_UPSERT": (RegistryStream, lambda data: [], ["workspace_listings"]),
    "STREAM_ACTIVITY_AFTER_REVOCATION": (
        RevocationMonitor,
        lambda data: [data],
        ["mapping_edits", "audit_log"],
    ),
    "STREAM_MAPPING_EDITS": (
        GrantStateStream,
        lambda data: [data["custom_mapping"]],
        ["mapping_edits"],
    ),
}


@pytest.mark.parametrize("expected", JOBS)
def test_result_is_unaffected_by_ordering_duplicates_compaction_and_batch_failure(
    spark, awkward_dir, tmp_path, expected
):
    job_class, make_args, tables = JOBS[expected]
    box = Sandbox(spark, awkward_dir)
    source_dirs = [str(tmp_path / table) for table in tables]

    def write_input(hash_buckets: str) -> None:
        for table, source_dir in zip(tables, source_dirs):
            df = box.data[table]
            subset_df = df.filter(f"pmod(hash({df.columns[0]}), 3) IN {hash_buckets}")
            subset_df.write.parquet(source_dir, "append")

    class FailsBeforeCommit(job_class):
        def absorb(self, batch_df, batch_id):
            super().absorb(batch_df, batch_id)
            raise InterruptedError("stopped")

    def run_job(cls):
        job = cls(spark, box.name("target"), *make_args(box.data))
        job.compact()
        job.follow(*source_dirs).awaitTermination()
        return job.result()

    write_input("(0, 1)")
    run_job(job_class)
    write_input("(1, 2)" if job_class is not GroupCostStream else "(2)")
    with pytest.raises(StreamingQueryException, match="stopped"):
        run_job(FailsBeforeCommit)
    assert_matches_sql(run_job(job_class), getattr(expected_sql, expected), awkward_dir)


def test_running_audit_feed_applies_revocation_from_next_batch(
    spark, sandbox, tmp_path
):
    ts = datetime(2025, 1, 1)
    events = [
        (n, 7 + n % 2, ts, ts, None, None, "sql", "read", 200, 1, None)
        for n in range(4)
    ]
    box = sandbox(audit_log=events, custom_mapping=[("7", READER), ("8", READER)])
    box.mount("identity_mapping", "group_members", "workspaces_detail")
    grants = box.copy("custom_mapping")
    job = AuditFeed(
        spark, box.name("feed"), CatalogTables(spark, box.deployment.mappings), READER
    )
    query = job.follow(str(tmp_path), every="100 milliseconds")

    def process_events(condition: str) -> None:
        box.data["audit_log"].filter(condition).write.parquet(str(tmp_path), "append")
        query.processAllAvailable()

    try:
        process_events("event_id < 2")
        grants.overwrite(grants.read().filter("workspace_id = '8'"))
        process_events("event_id >= 2")
    finally:
        query.stop()
    assert_rows_equal(
        job.result().select("event_id", "workspace_id"), [(0, 7), (1, 8), (3, 8)]
    )


def test_late_event_merges_sessions_across_month_boundary(spark, sandbox):
    start = datetime(2025, 1, 31, 23, 40)
    half_hour = timedelta(minutes=30)
    after_gap = start + 3 * half_hour + timedelta(microseconds=1)
    times = [start, start + 2 * half_hour, after_gap, start + half_hour]
    events = spark.createDataFrame(
        [(n, 7, "ann", ts) for n, ts in enumerate(times)], ACTOR_EVENTS
    )
    box = sandbox(custom_mapping=[("7", READER)])
    job = SessionStream(spark, box.name("sessions"), box.data, READER)
    assert_rows_equal(
        replay(job, events, deliveries=2),
        [
            (7, "ann", start, start + 2 * half_hour, 3),
            (7, "ann", after_gap, after_gap, 1),
        ],
    )


def test_registry_stream_quarantines_malformed_json_and_missing_ids(spark, sandbox):
    # Synthetic payloads; the last is intentionally malformed.
    payloads = ['{"workspace_id":1}', '{"workspace_name":"x"}', '{"workspace_id":']
    lines = [
        (n, datetime(2025, 1, 1), "aws", payload) for n, payload in enumerate(payloads)
    ]
    box = sandbox(workspace_listings=lines)
    job = RegistryStream(spark, box.name("registry"))
    assert replay(job, box.data["workspace_listings"], deliveries=2).count() == 1
    assert_rows_equal(
        job.quarantine.read().select("line_id", "payload", "problem"),
        [(1, payloads[1], "no workspace_id"), (2, payloads[2], "not a JSON object")],
    )


def test_event_table_scans_only_requested_days(spark, sandbox):
    table = EventTable(spark, sandbox().name("ledger"), ACTOR_EVENTS, "event_time")
    times = [datetime(2025, 1, 31), datetime(2025, 2, 1), datetime(2025, 2, 2)]
    table.append(
        spark.createDataFrame([(1, 7, "ann", ts) for ts in times], ACTOR_EVENTS)
    )
    days = DaySet({date(2025, 2, 1)})
    assert table.read(days).count() == 1
    assert table.read(days.onward()).count() == 2
    assert table.read(days.widened(before=1, after=1)).count() == 3
    assert "EqualTo(_day,2025-02-01)" in get_physical_plan(table.read(days))
    assert "_month=2025-01-01" not in get_physical_plan(table.read(days))


def test_event_table_compacts_small_files_and_drops_old_months(spark, sandbox):
    table = EventTable(spark, sandbox().name("ledger"), ACTOR_EVENTS, "event_time")
    events = [
        (n, 7, "ann", datetime(2025, month, 1)) for n, month in enumerate((1, 2, 2, 2))
    ]
    for event in events[:3]:
        table.append(spark.createDataFrame([event], ACTOR_EVENTS))
    old_files = set(table.read().inputFiles())
    table.compact()
    assert sorted(file in old_files for file in table.read().inputFiles()) == [
        False,
        True,
    ]
    table.append(spark.createDataFrame(events[3:], ACTOR_EVENTS))
    assert_rows_equal(table.read(), events)
    table.forget_months_before(date(2025, 2, 20))
    assert_rows_equal(table.read(), events[1:])


def test_single_row_upsert_writes_only_one_row(spark, sandbox):
    df = spark.range(1000).selectExpr("id AS key", "0L AS version")
    name = sandbox().name("latest")
    table = UpsertTable(
        spark, name, df.schema.toNullable(), ["key"], ["version"], initial=df
    )
    old_files = set(table.read().inputFiles())
    table.upsert(spark.sql("SELECT 5L AS key, 1L AS version"))
    assert (
        old_files < set(table.read().inputFiles())
        and spark.table(name.sql).count() == 1001
    )
    table.compact()
    assert spark.table(name.sql).count() == 1000
    assert_rows_equal(table.read().filter("version > 0"), [(5, 1)])


def test_late_event_loads_only_sessions_for_its_actor(spark, sandbox):
    events = [(n, 7, f"actor{n % 9}", datetime(2025, 1, 20 - n)) for n in range(10)]
    box = sandbox(custom_mapping=[("7", READER)])
    stored_counts = []

    class SessionStreamSpy(SessionStream):
        def _changes(self, stored_df, new_df):
            stored_counts.append(stored_df.count())
            return super()._changes(stored_df, new_df)

    job = SessionStreamSpy(spark, box.name("sessions"), box.data, READER)
    for batch_id, batch in enumerate((events[:9], events[9:])):
        job.absorb(spark.createDataFrame(batch, ACTOR_EVENTS), batch_id)
    assert stored_counts == [0, 1]


def test_revocation_monitor_scans_batch_once_per_event_table_and_once_to_match(
    spark, sandbox, saved_rows
):
    revoked_at = datetime(2025, 1, 10)
    rows = [(1, 7, "ann", revoked_at, None, None, None)]
    rows += [
        (None, 7, None, None, day, "ann", datetime(2025, 1, day))
        for day in range(1, 31)
    ]
    rows_read = spark.sparkContext.accumulator(0)

    def count_row(row):
        rows_read.add(1)
        return row

    box = sandbox()
    job = RevocationMonitor(spark, box.name("late_activity"), box.data)
    inputs = job.needed_columns([box.data["mapping_edits"], box.data["audit_log"]])
    batch_rdd = spark.sparkContext.parallelize(rows, 1).map(count_row)
    job.absorb(spark.createDataFrame(batch_rdd, job.prepare(*inputs).schema), 0)
    assert rows_read.value == 3 * len(rows)
    assert max(saved_rows()) == 7
    assert_rows_equal(
        job.result().select("event_id"), [(day,) for day in range(11, 18)]
    )


@pytest.mark.parametrize("edits_first", [True, False])
def test_revocation_join_handles_nulls_duplicates_and_late_data_on_either_side(
    spark, sandbox, edits_first
):
    start = datetime(2025, 1, 28)
    week = timedelta(days=7)
    tick = timedelta(microseconds=1)
    edits = [
        (1, start, "remove", " 007", "team"),
        (1, start, "remove", " 007", "team"),
        (2, start + 3 * week, "remove", "7", "team"),
        (3, start, "remove", None, "ann"),
        (4, start, "remove", "7", None),
        (5, None, "remove", "7", "ann"),
    ]
    times = [
        start,
        start + tick,
        start + week,
        start + week + tick,
        start + 4 * week,
        None,
    ]
    events = 2 * [(n, 7, "ann", ts) for n, ts in enumerate(times)]
    events += [(6, None, "ann", start + tick), (7, 7, None, start + tick)]
    events += [(8, 7, "team", start + tick), (9, 7, "ann", start + 4 * week + tick)]
    box = sandbox(
        mapping_edits=edits, group_members=[("team", "ann")] * 2 + [("team", "team")]
    )
    edits = box.data["mapping_edits"]
    events = spark.createDataFrame(events, ACTOR_EVENTS)
    job = RevocationMonitor(spark, box.name("late_activity"), box.data)
    batches = [job.prepare(edits, events.limit(0)), job.prepare(edits.limit(0), events)]
    for batch_id, batch_df in enumerate(batches if edits_first else reversed(batches)):
        job.absorb(batch_df, batch_id)
    job.absorb(job.prepare(edits.limit(0), events.limit(0)), 2)
    assert_rows_equal(
        job.result().select("edit_id", "event_id"), [(1, 1), (1, 2), (1, 8), (2, 4)]
    )
