"""Mergeable audit log aggregations that shuffle partial aggregates instead of raw events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, hll_sketch_agg, lit

from rowfence.functions.ids import WORKSPACE_KEY
from rowfence.operators.joins import join_lookup
from rowfence.operators.materialize import checkpointed

# 2^13 registers give a standard error of 1.2%; counts up to several hundred are nearly exact.
_HLL_BITS = 13
# A quantile's rank error is at most the group's row count divided by this value.
_QUANTILE_ACCURACY = 1000


def estimate_exposed_actors(audit_log: DataFrame, grants: DataFrame) -> DataFrame:
    """Return the workspace count and approximate distinct actor count for each granted identity.

    Builds one HyperLogLog sketch of actors per workspace and merges the sketches per identity,
    so (identity, actor) pairs are never materialized.
    """
    # Hash the names first, because the sketch ignores empty strings.
    actors = (
        audit_log.select(WORKSPACE_KEY, "actor_name")
        .dropna()
        .selectExpr(WORKSPACE_KEY, "xxhash64(actor_name) AS actor")
    )
    sketches = (
        actors.distinct()
        .groupBy(WORKSPACE_KEY)
        .agg(hll_sketch_agg("actor", _HLL_BITS).alias("sketch"))
    )
    grant_sketches = join_lookup(
        grants.select(WORKSPACE_KEY, "identity_name").distinct(),
        sketches,
        WORKSPACE_KEY,
        "left",
    )
    return grant_sketches.groupBy("identity_name").agg(
        expr("count(1) AS workspaces"),
        expr("hll_sketch_estimate(hll_union_agg(sketch, true)) AS actors"),
    )


def estimate_latency_quantiles(audit_log: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 duration of deduplicated events per workspace and service."""
    with_duration = audit_log.filter("duration_ms IS NOT NULL")
    events = with_duration.select(
        "event_id", WORKSPACE_KEY, "service_name", "duration_ms"
    ).distinct()
    quantiles_sql = (
        f"percentile_approx(duration_ms, array(0.5, 0.95, 0.99), {_QUANTILE_ACCURACY})"
    )
    return (
        events.groupBy(WORKSPACE_KEY, "service_name")
        .agg(expr("count(1) AS events"), expr(f"{quantiles_sql} AS ms"))
        .selectExpr(
            WORKSPACE_KEY,
            "service_name",
            "events",
            "ms[0] AS p50_ms",
            "ms[1] AS p95_ms",
            "ms[2] AS p99_ms",
        )
    )


def find_heavy_hitters(audit_log: DataFrame, inverse_support: int = 200) -> DataFrame:
    """Return actors that account for at least 1 / `inverse_support` of rows with a non-null actor.

    Counts are exact. Each task shuffles one partial count per actor, which is cheaper than the
    second scan of the log that a frequent-items sketch would need to verify its candidates.
    """
    by_actor = audit_log.filter("actor_name IS NOT NULL").groupBy("actor_name")
    counts, metrics = checkpointed(
        by_actor.agg(expr("count(1) AS estimated_rows")),
        total="coalesce(sum(estimated_rows), 0)",
    )
    with_total = counts.withColumn("total_rows", lit(metrics["total"]).cast("bigint"))
    return with_total.filter(f"estimated_rows * {inverse_support} >= total_rows")
