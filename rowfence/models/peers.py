"""Compute the activity of each actor's group peers without a pairwise self-join of members.

Each group's profiles are aggregated once into a *pool*, then the actor's own counts are subtracted.
Small pools are aggregated with a window in one task. Large pools are pre-aggregated and joined.
A *hub* actor, one in very many groups, is not replicated into each of their pools. It gets its own
pool, to which the other members of those groups are linked. The resulting sums are identical.

Every strategy produces *terms* of a mean: for one profile row, a `share` summed over `circles` peer
sets, where a peer set is either the other members of one group or all actors. A single shuffle
aggregates all the terms.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import any_value, col, expr, lit

from rowfence.operators.joins import (
    Lookup,
    join_lookup,
    join_many_to_many,
    build_lookups,
)
from rowfence.operators.materialize import checkpointed
from rowfence.operators.partitions import repartition_by_keys
from rowfence.session import run_concurrently

# High-volume actors are salted into several slices; all other actors have just one.
SLICE = ["actor_name", "slice"]
HABIT = [*SLICE, "facet", "value"]

# An actor in more groups than this is treated as a hub. Affects performance, not results.
POOLED_GROUPS = 256
# A pool with more member profile rows than this is large. Also affects performance only.
SMALL_POOL_HABITS = 50_000

_OWN_POOL = "'actor ' || actor_name"
_TERMS = "coalesce(sum(actor_habits), 0)"


def with_peer_share(
    profiles: DataFrame, num_facets: int, group_members: DataFrame
) -> DataFrame:
    """Add `peer_share`: the mean of a value's global share and its share among each group's peers.

    `profiles` holds each actor's event counts in `overall`, counting every event once per facet.
    Facets are numbered from 0 to `num_facets - 1`. The result is partitioned by `SLICE`.
    """
    counts = profiles.select(*HABIT, "overall")
    totals = counts.groupBy("actor_name").agg(
        expr("sum(IF(facet = 0, overall, 0)) AS actor_events"),
        expr("count(1) AS actor_habits"),
    )
    actors = Lookup.of(totals, events="coalesce(sum(actor_events), 1)", terms=_TERMS)
    global_terms, (group_terms, group_term_count) = run_concurrently(
        profiles.sparkSession,
        lambda: _global_share_terms(profiles, num_facets, actors.figures["events"]),
        lambda: _group_share_terms(
            counts, _build_peer_group_links(actors, group_members)
        ),
    )
    terms = global_terms.unionByName(group_terms, allowMissingColumns=True)
    passthrough = [
        any_value(name, True).alias(name)
        for name in profiles.columns
        if name not in HABIT
    ]
    grouped = repartition_by_keys(
        terms, actors.figures["terms"] + group_term_count, *SLICE
    ).groupBy(*HABIT)
    return grouped.agg(*passthrough, expr("sum(share) / sum(circles) AS peer_share"))


def _global_share_terms(
    profiles: DataFrame, num_facets: int, total_events: int
) -> DataFrame:
    """Add each value's share of all events to the profile rows, keeping all their columns.

    Each facet has its own lookup, so a high-cardinality facet does not force the others to shuffle.
    """
    facet_dfs = [profiles.filter(f"facet = {facet}") for facet in range(num_facets)]
    share = expr(f"sum(overall) / {total_events} AS share")
    share_lookups = build_lookups(*(df.groupBy("value").agg(share) for df in facet_dfs))
    terms = [lookup.join(df, "value") for lookup, df in zip(share_lookups, facet_dfs)]
    return reduce(DataFrame.union, terms).withColumn("circles", lit(1))


def _build_peer_group_links(actors: Lookup, group_members: DataFrame) -> DataFrame:
    """Link actors to the `pool` of each group with active peers, weighted by 1 / peer events."""
    members = group_members.selectExpr(
        "member_name", "'group ' || group_name"
    ).distinct()
    active_members, _ = checkpointed(
        actors.join(members.toDF("actor_name", "pool"), "actor_name")
    )
    totals = active_members.groupBy("pool").agg(
        expr("sum(actor_events) AS group_events"),
        expr(f"sum(actor_habits) > {SMALL_POOL_HABITS} AS is_large"),
    )
    with_peers = join_lookup(active_members, totals, "pool").filter(
        "group_events > actor_events"
    )
    weight = "1 / (group_events - actor_events) AS weight"
    return with_peers.selectExpr(
        "actor_name", "actor_habits", "pool", weight, "is_large"
    )


def _group_share_terms(profiles: DataFrame, links: DataFrame) -> tuple[DataFrame, int]:
    """Return the terms for all of each actor's groups, with an estimated row count."""
    links, _ = checkpointed(links)
    group_counts = links.groupBy("actor_name").agg(expr("count(1) AS circles"))
    hubs = Lookup.of(group_counts.filter(f"circles > {POOLED_GROUPS}"))
    links_to_aggregate = links.filter("is_large").unionByName(
        hubs.join(links, "actor_name", "semi")
    )
    agg_pools = Lookup.of(links_to_aggregate.select("pool").distinct())
    links = links.drop("is_large").withColumn("circles", lit(1))
    if agg_pools.count == 0:
        return _small_pool_terms(profiles, links)
    terms, counts = zip(
        *run_concurrently(
            profiles.sparkSession,
            lambda: _small_pool_terms(profiles, agg_pools.join(links, "pool", "anti")),
            lambda: _aggregated_pool_terms(
                profiles, agg_pools.join(links, "pool", "semi"), hubs
            ),
        )
    )
    return reduce(DataFrame.unionByName, terms), sum(counts)


def _small_pool_terms(profiles: DataFrame, links: DataFrame) -> tuple[DataFrame, int]:
    """Return a term per profile row and link, and the count. `SMALL_POOL_HABITS` bounds windows."""
    members = Lookup.of(links, terms=_TERMS)
    term_count = members.figures["terms"]
    pooled = repartition_by_keys(
        members.join(profiles, "actor_name"), term_count, "pool"
    )
    share = "weight * (sum(overall) OVER (PARTITION BY pool, facet, value) - overall) AS share"
    return pooled.selectExpr(*HABIT, share, "circles"), term_count


def _aggregated_pool_terms(
    profiles: DataFrame, links: DataFrame, hubs: Lookup
) -> tuple[DataFrame, int]:
    """Return the terms for pools that are large or contain a hub, with an estimated row count."""

    def split_hubs(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return hubs.join(df, "actor_name", "anti"), hubs.join(df, "actor_name", "semi")

    hub_memberships = split_hubs(links)[1].selectExpr("pool", f"{_OWN_POOL} AS joiner")
    links_to_hubs = (
        join_many_to_many(links, hub_memberships, "pool")
        .filter(f"joiner <> {_OWN_POOL}")
        .groupBy("actor_name", "actor_habits", col("joiner").alias("pool"))
        .agg(expr("sum(weight) AS weight"), expr("0 AS circles"))
    )
    regular_links, hub_links = split_hubs(links.unionByName(links_to_hubs))
    regular_links = Lookup.of(regular_links, terms=_TERMS)
    regular_profiles = regular_links.join(profiles, "actor_name")
    hub_profiles = hubs.join(profiles, "actor_name")
    pools = Lookup.of(
        regular_profiles.filter("circles = 1")
        .groupBy("pool", "facet", "value")
        .agg(expr("sum(overall) AS in_pool"))
        .union(hub_profiles.selectExpr(_OWN_POOL, "facet", "value", "overall"))
    )
    # Regular actors look up their values in their few pools; hubs scan all their pools' values.
    regular_terms = pools.join(regular_profiles, ["pool", "facet", "value"]).selectExpr(
        *HABIT, "weight * (in_pool - circles * overall) AS share", "circles"
    )
    join_keys = ["actor_name", "facet", "value"]
    by_hub_value = pools.join(hub_links, "pool").groupBy(*join_keys)
    hub_terms = hub_profiles.join(
        by_hub_value.agg(expr("sum(weight * in_pool) AS share")), join_keys, "left"
    )
    return (
        regular_terms.union(hub_terms.select(*regular_terms.columns)),
        regular_links.figures["terms"],
    )
