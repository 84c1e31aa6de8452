"""Tests for event deduplication and shuffle behavior in the unentitled activity report."""

from datetime import datetime

from rowfence.operators.partitions import repartition_with_salt
from rowfence.reports import coverage
from rowfence.reports.queries import unentitled_activity
from rowfence.session import shuffle_partitions
from tests.compare import assert_rows_equal, count_shuffled_rows

EARLY = datetime(2025, 1, 1)
LATE = datetime(2025, 1, 2)


def make_event(event_id, workspace_id, actor_name, at=EARLY, status=200):
    return (
        event_id,
        workspace_id,
        at,
        at,
        actor_name,
        None,
        "sql",
        "read",
        status,
        1,
        None,
    )


def test_events_are_deduplicated_and_counted_in_one_shuffle(
    spark, monkeypatch, dataset
):
    shuffled_row_counts = []
    original_checkpointed = coverage.checkpointed

    def checkpoint_spy(df):
        shuffled_row_counts.append(count_shuffled_rows(df, "actor_name"))
        return original_checkpointed(df)

    monkeypatch.setattr(coverage, "checkpointed", checkpoint_spy)
    data = dataset(audit_log=[make_event(n, 7, f"user{n % 2000}") for n in range(6000)])
    counts_df = unentitled_activity(spark, data.folder).select("actor_name", "events")
    assert_rows_equal(counts_df, [(f"user{n}", 3) for n in range(2000)])
    assert shuffled_row_counts == [6000]


def test_drops_only_exact_duplicates_and_null_workspace_or_actor(spark, dataset):
    events = [
        make_event(1, 7, "ann"),
        make_event(1, 7, "ann", status=403),
        make_event(1, 7, "ann", at=LATE),
        make_event(1, 0, "ann", at=None, status=None),
        make_event(None, 7, "ann", status=None),
        make_event(2, None, "ann"),
        make_event(3, 7, None),
        make_event(4, 8, "ann"),
    ]
    data = dataset(
        audit_log=2 * events,
        custom_mapping=[("8", "team")],
        group_members=[("team", "ann")],
    )
    assert_rows_equal(
        unentitled_activity(spark, data.folder),
        [(7, "ann", 4, 2, EARLY, LATE), (0, "ann", 1, 0, None, None)],
    )


def test_empty_audit_log_has_no_activity(spark, dataset):
    assert_rows_equal(unentitled_activity(spark, dataset().folder), [])


def test_salting_splits_hot_key_and_colocates_duplicates(spark):
    df = spark.range(20_000).selectExpr("id", "IF(id % 5 < 2, NULL, id div 10) AS key")
    salted_df = repartition_with_salt(df.union(df), ["key"], dealt_by="id")
    assert salted_df.distinct().count() == 20_000
    assert salted_df.select("key", "slice").distinct().count() < 2_200
    max_group_size = (
        salted_df.groupBy("key", "slice").count().selectExpr("max(count)").first()[0]
    )
    assert max_group_size < 40_000 / shuffle_partitions(spark) / 4
