from collections import Counter
from datetime import datetime, timedelta
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, rand, spark_partition_id

from rowfence.operators import joins
from rowfence.operators.joins import Lookup, find_hot_keys, join_lookup
from rowfence.operators.ranges import BLOCK_SIZE
from rowfence.operators.ranking import latest_per_key, running_totals, top_per_key
from rowfence.operators.timelines import trailing_counts
from rowfence.operators.upsert import AmbiguousUpsert, upsert
from rowfence.session import BROADCAST_BYTES
from tests.compare import assert_rows_equal, get_physical_plan, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the keys are 0 and a third are null."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END AS key"
    return spark.range(9000, numPartitions=8).selectExpr(key_expr)


@pytest.mark.parametrize(("limit", "adaptive"), [(10**6, True), (0, True), (0, False)])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_plain_join(frame, configure, skewed, how, limit, adaptive):
    configure("spark.sql.adaptive.enabled", adaptive)
    configure(BROADCAST_BYTES, limit)
    lookup_df = frame(
        "key long, name string", [(0, "a"), (0, "b"), (4, None), (None, "c"), (-1, "d")]
    )
    expected_df = skewed.join(lookup_df, "key", how)
    assert collect_sorted_rows(
        join_lookup(skewed, lookup_df, "key", how)
    ) == collect_sorted_rows(expected_df)


def test_lookup_size_is_measured_in_bytes_not_rows(frame, configure):
    configure(BROADCAST_BYTES, 1000)
    assert Lookup.of(frame("name string", [("x",)])).fits_broadcast
    assert not Lookup.of(frame("name string", [("x" * 1000,)])).fits_broadcast
    assert not Lookup.of(frame("names array<string>", [(["x" * 1000],)])).fits_broadcast


def test_hot_keys_are_salted_when_broadcast_is_disabled(spark, configure, skewed):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    assert_rows_equal(
        find_hot_keys(skewed, ["key"]).select("_key.key", "_slices"),
        [(0, 3), (None, 3)],
    )
    joined_df = join_lookup(skewed, spark.range(500).toDF("key"), "key", "left")
    key_partition_counts = Counter(
        collect_sorted_rows(joined_df.select("key", spark_partition_id()))
    )
    assert max(key_partition_counts.values()) < 2500


def test_aqe_splits_skewed_lookup_join_between_aggregations(spark, configure, skewed):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1000)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1000)
    fact_df = skewed.withColumn("load", rand(0))
    lookup_df = skewed.groupBy("key").count()
    aggregated_df = (
        join_lookup(fact_df, lookup_df, "key")
        .groupBy("key")
        .agg(F.sum("load"), F.max("count"))
    )
    aggregated_df.collect()
    assert "skew=true" in get_physical_plan(aggregated_df)


def test_many_to_many_join_salts_high_fanout_keys(frame, monkeypatch):
    monkeypatch.setattr(joins, "PAIRS_PER_SLICE", 100)
    row_counts = {
        "tall": (300, 10),
        "wide": (10, 300),
        "small": (2, 3),
        "lone": (200, 0),
        None: (20, 20),
    }
    left_df, right_df = (
        frame(
            f"key string, {name} int",
            [(k, n) for k in row_counts for n in range(row_counts[k][side])],
        )
        for side, name in enumerate("ab")
    )
    joined_df = joins.join_many_to_many(left_df, right_df, "key")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    assert (
        max(
            Counter(
                collect_sorted_rows(joined_df.select("key", spark_partition_id()))
            ).values()
        )
        < 1000
    )


def test_latest_per_key_handles_nulls(frame):
    rows = [
        (1, 5, "old"),
        (1, 6, None),
        (2, None, "only"),
        (3, None, "x"),
        (3, -9, "dated"),
    ]
    latest_df = latest_per_key(
        frame("key int, at int, name string", rows), ["key"], ["at"]
    )
    assert_rows_equal(latest_df, [(1, 6, None), (2, None, "only"), (3, -9, "dated")])


def test_top_per_key_limits_rows_before_shuffle(skewed):
    top_df = top_per_key(skewed.withColumn("n", F.hash("key")), ["key"], ["n"], 2)
    assert "Partial" in get_physical_plan(top_df)
    assert top_df.filter("key = 0").count() == 2


def test_running_totals_accumulate_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    totals_df = running_totals(spark.range(200), [desc("id")], rank="1", total="id")
    ids = range(199, -1, -1)
    assert_rows_equal(totals_df, list(zip(ids, range(1, 201), accumulate(ids))))
    assert "SinglePartition" not in get_physical_plan(totals_df)


def test_upsert_updates_matched_and_inserts_unmatched_rows(frame):
    schema = "a int, b string, value string"
    target_rows = [
        (1, "x", "old"),
        (1, "x", "older"),
        (1, "y", "kept"),
        (2, None, "kept"),
    ]
    source_rows = [
        (1, "x", None),
        (2, None, "new"),
        (3, "z", "twice"),
        (3, "z", "twice"),
    ]
    merged_df = upsert(
        frame(schema, target_rows), frame(schema, source_rows), ["a", "b"]
    )
    assert_rows_equal(merged_df, [source_rows[0], *source_rows, *target_rows[2:]])


def test_upsert_rejects_multiple_updates_to_same_row(frame):
    schema = "key int, value string"
    with pytest.raises(AmbiguousUpsert, match="'key': 1"):
        upsert(
            frame(schema, [(1, "old")]), frame(schema, [(1, "a"), (1, "b")]), ["key"]
        )


def test_upsert_distributes_hot_key_duplicates_across_partitions(spark, frame):
    target_df = spark.range(3 * BLOCK_SIZE + 1).selectExpr("1 AS key", "'old' AS value")
    merged_df = upsert(
        target_df, frame("key int, value string", [(1, "new"), (2, "new")]), ["key"]
    )
    assert Counter(collect_sorted_rows(merged_df)) == {
        (1, "new"): 3 * BLOCK_SIZE + 1,
        (2, "new"): 1,
    }
    assert (
        max(
            Counter(
                collect_sorted_rows(merged_df.select(spark_partition_id()))
            ).values()
        )
        <= BLOCK_SIZE + 1
    )


def test_trailing_counts_match_brute_force(frame):
    rng, window = Random(1), timedelta(minutes=10)

    def make_random_timestamp() -> datetime:
        offset = timedelta(
            minutes=5 * rng.randrange(12), microseconds=rng.choice([-1, 0, 1])
        )
        return datetime(1969, 12, 31, 23, 30) + offset

    events = [(rng.choice("ab"), make_random_timestamp()) for _ in range(150)]
    expected = {
        (
            key,
            ts,
            sum(
                other_key == key and ts - window <= other_ts <= ts
                for other_key, other_ts in events
            ),
        )
        for key, ts in events
    }
    counts_df = trailing_counts(
        frame("key string, at timestamp_ntz", events), ["key"], "at", window
    )
    assert_rows_equal(counts_df, list(expected))
