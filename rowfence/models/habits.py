"""Detect days on which an actor deviates from its own activity profile and those of its groups.

A profile is the distribution of events over one facet: workspace, hour of day or action. Each day
is scored against the actor's other days, smoothed with a prior from the other members of its
groups. A new actor is therefore compared with its peers, and first-time access to a workspace is
less anomalous if they also use it. Surprisal is the mean information of the day's events, in bits.

Daily counts are nested in each profile row, and rows are partitioned by actor, so aggregation is
partition-local and shuffle data compresses well. High-volume actors are salted across many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowfence.access.policy import AccessPolicy
from rowfence.access.probe import GrantLookup
from rowfence.functions.ids import WORKSPACE_KEY
from rowfence.models.peers import HABIT, SLICE, with_peer_share
from rowfence.operators.joins import Lookup
from rowfence.operators.materialize import checkpointed, written
from rowfence.operators.partitions import repartition_by_keys
from rowfence.session import run_concurrently

# Sentinel for a missing workspace id, since null join keys never match.
_NO_WORKSPACE = -(2**63)

# SQL expressions that encode each facet of an event as a number.
FACETS = {
    "workspace": f"coalesce({WORKSPACE_KEY}, {_NO_WORKSPACE})",
    "hour": "BIGINT(hour(event_time))",
    "action": "xxhash64(action_name)",
}
_IS = {facet: f"facet = {index}" for index, facet in enumerate(FACETS)}

# Weight of the peer prior, as an equivalent number of the actor's own events.
PEER_WEIGHT = 10

# Target events per slice (salt bucket) of an actor. Affects performance, not results.
EVENTS_PER_SLICE = 50_000

_DAY = ["actor_name", "activity_date"]
# An actor has one row per day, so the window partition size is bounded by the number of days.
_OF_ACTOR = "OVER (PARTITION BY actor_name)"


def score_days(audit_log: DataFrame, policy: AccessPolicy) -> DataFrame:
    """Return an anomaly `score` for each actor and active day; higher means more unusual.

    `<facet>_surprise` is the surprisal per facet, `peer_surprise` is the total under the peer prior
    alone, and `unentitled_events` counts events in workspaces the actor has no grant for.
    `score` is the total surprisal in excess of the actor's other days, times the square root of
    `events`, so consistently varied actors and single outlier events both score low.
    """
    profiles, _ = written(_build_activity_profiles(audit_log))
    log_counts, unentitled_counts = run_concurrently(
        audit_log.sparkSession,
        lambda: _aggregate_daily_log_counts(
            with_peer_share(profiles, len(FACETS), policy.group_members)
        ),
        lambda: _trespasses(profiles, policy),
    )
    return _with_anomaly_score(
        _compute_surprisal(
            log_counts.unionByName(unentitled_counts, allowMissingColumns=True)
        )
    )


def _build_activity_profiles(audit_log: DataFrame) -> DataFrame:
    """Count events per actor and facet value, `overall` and by `days`, once for each facet."""
    events = audit_log.filter("actor_name IS NOT NULL").selectExpr(
        "event_id",
        "actor_name",
        "CAST(event_time AS DATE) AS activity_date",
        *(f"{expr} AS {facet}" for facet, expr in FACETS.items()),
    )
    num_slices = F.expr(f"ceil(count(1) / {EVENTS_PER_SLICE}) AS slices")
    event_count, skewed_actors = run_concurrently(
        audit_log.sparkSession,
        events.count,
        lambda: Lookup.of(
            events.groupBy("actor_name").agg(num_slices).filter("slices > 1")
        ),
    )

    def repartition_with_salt(df: DataFrame, hash_cols: str) -> DataFrame:
        salt = F.expr(f"pmod(xxhash64({hash_cols}), coalesce(slices, 1))")
        salted = skewed_actors.join(df, "actor_name", "left").withColumn("slice", salt)
        return repartition_by_keys(
            salted.drop("slices"), event_count * len(FACETS), *SLICE
        )

    def sum_by_day(df: DataFrame) -> DataFrame:
        return df.groupBy(*HABIT, "activity_date").agg(F.expr("sum(events) AS events"))

    facet_values = f"posexplode(array({', '.join(FACETS)})) AS (facet, value)"
    deduped = repartition_with_salt(events, "event_id").distinct()
    counts = sum_by_day(
        deduped.selectExpr(*SLICE, "activity_date", facet_values, "1 AS events")
    )
    counts = sum_by_day(
        repartition_with_salt(counts.sortWithinPartitions(*HABIT), "facet, value")
    )
    profiles = counts.groupBy(*HABIT).agg(
        F.expr("sum(events) AS overall"),
        F.expr("collect_list(struct(activity_date, events)) AS days"),
    )
    return profiles.sortWithinPartitions(*HABIT)


def _trespasses(profiles: DataFrame, policy: AccessPolicy) -> DataFrame:
    """Count `unentitled_events` (no workspace grant) per actor and day, omitting days with none."""
    workspace_profiles = profiles.filter(
        f"{_IS['workspace']} AND value <> {_NO_WORKSPACE}"
    )
    pairs = workspace_profiles.selectExpr(
        "actor_name", f"value AS {WORKSPACE_KEY}", "days"
    )
    unentitled = (
        GrantLookup.of(policy).uncovered(pairs).selectExpr("actor_name", "inline(days)")
    )
    return unentitled.groupBy(*_DAY).agg(F.expr("sum(events) AS unentitled_events"))


def _aggregate_daily_log_counts(profiles: DataFrame) -> DataFrame:
    """Sum events and the logs of their smoothed leave-one-day-out counts, per slice and day.

    An event's probability is its smoothed count over a denominator shared by the whole day, so
    `_compute_surprisal` can normalize the sums afterwards.
    """
    log_count = f"events * log2(overall - events + {PEER_WEIGHT} * peer_share)"
    by_day = profiles.selectExpr("*", "inline(days)").groupBy(*SLICE, "activity_date")
    return by_day.agg(
        F.expr(f"sum(IF({_IS['workspace']}, events, 0)) AS events"),
        *(
            F.expr(f"sum(IF({_IS[facet]}, {log_count}, 0)) AS {facet}_seen")
            for facet in FACETS
        ),
        F.expr("sum(-events * log2(peer_share)) AS peer_bits"),
    )


def _compute_surprisal(partial_sums: DataFrame) -> DataFrame:
    """Merge each day's partial sums and compute its surprisal given the actor's other days."""
    sum_exprs = [
        F.sum(name).alias(name) for name in partial_sums.drop(*SLICE, *_DAY).columns
    ]
    daily_totals = partial_sums.repartition("actor_name").groupBy(*_DAY).agg(*sum_exprs)
    log_denominator = F.expr(f"log2(sum(events) {_OF_ACTOR} - events + {PEER_WEIGHT})")
    dated = daily_totals.withColumn("all_seen", log_denominator).filter(
        "activity_date IS NOT NULL"
    )
    return dated.selectExpr(
        *_DAY,
        "events",
        "coalesce(unentitled_events, 0) AS unentitled_events",
        *(
            f"greatest(all_seen - {facet}_seen / events, 0) AS {facet}_surprise"
            for facet in FACETS
        ),
        "peer_bits / events AS peer_surprise",
    )


def _with_anomaly_score(surprisal: DataFrame) -> DataFrame:
    """Add `score`. Baselines of actors with little history shrink toward the global mean."""
    total = " + ".join(f"{facet}_surprise" for facet in FACETS)
    bits = f"({total}) * events"
    days, metrics = checkpointed(
        surprisal.selectExpr(
            "*",
            f"sum({bits}) {_OF_ACTOR} AS actor_bits",
            f"sum(events) {_OF_ACTOR} AS actor_events",
        ),
        usual=f"coalesce(sum({bits}) / sum(events), 0)",
    )
    baseline_bits = f"actor_bits - {bits} + {PEER_WEIGHT * metrics['usual']}D"
    baseline = f"({baseline_bits}) / (actor_events - events + {PEER_WEIGHT})"
    return days.selectExpr(
        *surprisal.columns, f"({total} - {baseline}) * sqrt(events) AS score"
    )
