"""Connected and strongly connected components of edge lists with `source` and `target` columns."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from rowfence.operators.joins import Lookup, join_lookup
from rowfence.operators.materialize import LoopState, written
from rowfence.operators.paths import KnownPaths


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each endpoint in `edges`, ignoring direction and self-loops.

    Each iteration contracts every node into the minimum of itself and its neighbours under a new
    pseudo-random ordering. This shrinks any graph by a constant factor in expectation (Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020). `component` is an
    arbitrary member of the component.
    """
    contractions: list[Lookup] = []
    state = LoopState(edges.sparkSession)
    for seed in count():
        edges, metrics = state.advance(
            edges.filter("source <> target")
            .selectExpr(
                "least(source, target) AS source", "greatest(source, target) AS target"
            )
            .distinct()
        )
        if metrics["count"] == 0:
            break
        endpoints = edges.selectExpr(
            "explode(array(source, target)) AS node",
            f"IF(xxhash64({seed}, source) < xxhash64({seed}, target), source, target) AS choice",
        )
        representative = expr(f"min_by(choice, xxhash64({seed}, choice)) AS component")
        contractions.append(Lookup.of(endpoints.groupBy("node").agg(representative)))
        edges = _with_endpoint_labels(edges, contractions[-1]).selectExpr(
            "source_label AS source", "target_label AS target"
        )

    if not contractions:
        return edges.selectExpr("source AS node", "target AS component")
    labels = contractions[0].rows.selectExpr("node AS origin", "component AS node")
    for contraction in contractions[1:]:
        labels = contraction.join(labels, "node", "left").selectExpr(
            "origin", "coalesce(component, node) AS node"
        )
        if not contraction.fits_broadcast:
            labels, _ = state.advance(labels)
    return labels.selectExpr("origin AS node", "node AS component")


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each node that lies on a cycle.

    Mutually reachable nodes share a component, identified by an arbitrary member. Path expansion
    finds short cycles in a few iterations. If the next iteration could produce too many paths
    relative to the edge count, as with a long cycle or a high-degree node, fall back to label
    propagation, which stores only two labels per node.
    """
    paths = KnownPaths(edges)
    while not paths.complete:
        if not paths.grows_cheaply():
            return _scc_by_label_propagation(paths.edges.drop("hops"))
        paths.grow()
    reversed_paths = paths.rows.selectExpr("target AS source", "source AS target")
    mutual_paths = paths.rows.join(reversed_paths, ["source", "target"], "semi")
    return mutual_paths.groupBy(expr("source AS node")).agg(
        expr("min(target) AS component")
    )


def describe_components(labels: DataFrame) -> DataFrame:
    """Map (node, component) to (node, smallest, size): the component's minimum node and size."""
    summary = labels.groupBy("component").agg(
        expr("min(node) AS smallest"), expr("count(1) AS size")
    )
    return join_lookup(labels, summary, "component").drop("component")


def _scc_by_label_propagation(edges: DataFrame) -> DataFrame:
    """Find strongly connected components by forward and backward label propagation.

    Each node is labelled with its minimum ancestor and minimum descendant, including itself. An
    edge whose endpoint labels differ cannot be on a cycle and is dropped. Nodes that have the same
    node as both labels form that node's component. The remaining edges are processed again under
    a new ordering.
    """
    components = []
    for seed in count():
        labels = Lookup.of(_propagate_min_labels(edges, seed))
        labelled = _with_endpoint_labels(edges, labels)
        same_label_edges, metrics = written(
            labelled.filter("source_label = target_label").select(
                *edges.columns, "source_label.*"
            ),
            unsettled="count_if(ancestor <> descendant)",
        )
        resolved_edges = same_label_edges.filter("ancestor = descendant")
        components.append(
            resolved_edges.selectExpr("source AS node", "ancestor AS component")
        )
        if metrics["unsettled"] == 0:
            break
        edges = same_label_edges.filter("ancestor <> descendant").select(
            "source", "target"
        )
    return reduce(DataFrame.union, components).distinct()


def _propagate_min_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Return (node, kin), where `kin` holds the node's minimum `ancestor` and `descendant`.

    Nodes are ordered pseudo-randomly by `seed`. Each node considers its neighbours' labels and its
    own label's label (pointer jumping), so long chains converge in few iterations.
    """
    adjacency = edges.selectExpr(
        "stack(2, true, target, source, false, source, target) AS (upward, node, relative)"
    )
    labels = edges.selectExpr("explode(array(source, target)) AS node").distinct()
    labels = labels.selectExpr(
        "explode(array(true, false)) AS upward", "node", "node AS label"
    )
    changed = True
    state = LoopState(edges.sparkSession)
    while changed:
        links = adjacency.union(labels.select("upward", "node", "label"))
        candidate_labels = join_lookup(
            links,
            labels.selectExpr("upward", "node AS relative", "label"),
            ["upward", "relative"],
        ).selectExpr("upward", "node", "label", "false AS own")
        labels, metrics = state.advance(
            candidate_labels.union(labels.selectExpr("upward", "node", "label", "true"))
            .groupBy("upward", "node")
            .agg(
                expr(f"min_by(label, struct(xxhash64({seed}, label), label)) AS label"),
                expr("max(label) FILTER (WHERE own) AS previous"),
            ),
            changed="count_if(label <> previous)",
        )
        changed = metrics["changed"]
    return labels.groupBy("node").agg(
        struct(
            expr("max(label) FILTER (WHERE upward) AS ancestor"),
            expr("max(label) FILTER (WHERE NOT upward) AS descendant"),
        ).alias("kin")
    )


def _with_endpoint_labels(edges: DataFrame, labels: Lookup) -> DataFrame:
    """Add `source_label` and `target_label` from `labels`, a lookup of `node` and its label."""
    for endpoint in ("source", "target"):
        labelled = labels.join(edges.withColumn("node", col(endpoint)), "node").drop(
            "node"
        )
        edges = labelled.toDF(*edges.columns, f"{endpoint}_label")
    return edges
