"""Impact analysis across shared administrators and downstream table lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowfence.functions.ids import WORKSPACE_KEY
from rowfence.functions.sets import set_fingerprint
from rowfence.operators.components import connected_components, describe_components
from rowfence.operators.joins import Lookup, join_lookup, join_many_to_many
from rowfence.operators.materialize import written
from rowfence.operators.paths import distances_from, shortest_paths
from rowfence.session import run_concurrently
from rowfence.sources.assignments import IS_ADMIN, GRANT_KEYS

# Minimum in-degree * out-degree for a table to be treated as a hub. Affects performance only.
HUB_PATHS = 1024


def find_admin_components(account_mapping: DataFrame) -> DataFrame:
    """Label each workspace with the minimum id and size of its shared-admin connected component.

    Each administrator's workspaces are linked only to the one with the minimum id rather than
    pairwise, so the edge count never exceeds the mapping's row count.
    """
    admins = account_mapping.filter(IS_ADMIN).select(*GRANT_KEYS).dropna()
    hubs = admins.groupBy("identity_name").agg(expr(f"min({WORKSPACE_KEY}) AS target"))
    edges = join_lookup(admins, hubs, "identity_name").selectExpr(
        f"{WORKSPACE_KEY} AS source", "target"
    )
    components = describe_components(connected_components(edges)).withColumnRenamed(
        "node", WORKSPACE_KEY
    )
    workspaces = account_mapping.select(WORKSPACE_KEY).dropna().distinct()
    return workspaces.join(components, WORKSPACE_KEY, "left").selectExpr(
        WORKSPACE_KEY,
        f"coalesce(smallest, {WORKSPACE_KEY}) AS component_id",
        "coalesce(size, 1) AS component_size",
    )


def count_downstream_tables(lineage: DataFrame) -> DataFrame:
    """Return each source table's downstream table count and the distance to the farthest one.

    Per-source paths are enumerated only up to the first hub. The rest of the graph is traversed
    once per hub, and counted once for all tables that reach the same hubs.
    """
    edges = lineage.selectExpr("source_table AS source", "target_table AS target")
    edges, _ = written(edges.filter("source <> target").distinct())
    endpoints = edges.selectExpr(
        "stack(2, source, true, target, false) AS (source, leaves)"
    )
    degree_product = expr("DOUBLE(count_if(leaves)) * count_if(NOT leaves) AS paths")
    hubs = Lookup.of(
        endpoints.groupBy("source")
        .agg(degree_product)
        .filter(f"paths >= {HUB_PATHS}")[["source"]]
    )
    if hubs.count:
        counts = _count_reachable_via_hubs(edges, hubs)
    else:
        counts = (
            shortest_paths(edges)
            .filter("source <> target")
            .selectExpr("*", "1 AS tables")
        )
    return counts.groupBy(expr("source AS table_name")).agg(
        expr("sum(tables) AS downstream_tables"), expr("max(hops) AS farthest_hops")
    )


def _count_reachable_via_hubs(edges: DataFrame, hubs: Lookup) -> DataFrame:
    """Return (source, hops, tables): the number of other tables reachable at each distance.

    A *cohort* is a set of sources that reach the same hubs at the same distances, after subtracting
    each source's distance to its nearest hub (`lead`). Each source inherits its cohort's counts,
    corrected for the source itself and for tables it also reaches without passing through a hub.
    """
    hub_self_paths = hubs.rows.selectExpr("source", "source AS target", "0 AS hops")
    local_paths, paths_from_hubs = run_concurrently(
        edges.sparkSession,
        lambda: shortest_paths(hubs.join(edges, "source", "anti")).filter(
            "source <> target"
        ),
        lambda: distances_from(
            hubs.rows.selectExpr("source AS hub", "source AS node"), edges
        ),
    )
    paths_to_hubs = join_lookup(
        local_paths, hubs.rows.toDF("target"), "target", "semi"
    ).unionByName(hub_self_paths)
    min_hub_distances = paths_to_hubs.groupBy("source").agg(expr("min(hops) AS lead"))
    hub_offsets = paths_to_hubs.join(min_hub_distances, "source").selectExpr(
        "*", "target AS hub", "hops - lead AS delay"
    )
    cohorts, _ = written(
        hub_offsets.groupBy("source", "lead").agg(
            set_fingerprint("struct(hub, delay)").alias("cohort")
        )
    )
    cohort_hubs = (
        hub_offsets.join(cohorts, "source").select("cohort", "hub", "delay").distinct()
    )
    cohort_distances, _ = written(
        join_many_to_many(cohort_hubs, paths_from_hubs, "hub")
        .groupBy("cohort", expr("node AS target"))
        .agg(expr("min(delay + hops) AS beyond"))
    )

    cohort_counts = cohort_distances.groupBy("cohort", "beyond").count()
    inherited_counts = join_many_to_many(cohorts, cohort_counts, "cohort").selectExpr(
        "source", "lead + beyond AS hops", "count AS tables"
    )
    source_paths = local_paths.union(cohorts.selectExpr("source", "source", "0")).join(
        cohorts, "source", "left"
    )
    corrections = source_paths.join(
        cohort_distances, ["cohort", "target"], "left"
    ).selectExpr(
        "source",
        "stack(2, lead + beyond, -1, least(hops, lead + beyond), 1) AS (hops, tables)",
    )
    grouped_counts = (
        inherited_counts.union(corrections).filter("hops > 0").groupBy("source", "hops")
    )
    return grouped_counts.agg(expr("sum(tables) AS tables")).filter("tables > 0")
