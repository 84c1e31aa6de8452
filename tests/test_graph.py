"""Compare the graph operators against a reference breadth-first search."""

from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest

from rowfence.graphs import spread
from rowfence.operators import paths
from rowfence.operators.components import (
    connected_components,
    describe_components,
    strongly_connected_components,
)
from tests.compare import assert_rows_equal

EDGE_SCHEMA = "source long, target long"


def search(edges):
    """Return {(source, target): shortest path length} for every reachable pair, using BFS."""
    successors, hops = defaultdict(set), {}
    for source, target in edges:
        successors[source].add(target)
    for start in list(successors):
        frontier, distance = {start}, 0
        while frontier:
            distance += 1
            frontier = {
                dst
                for src in frontier
                for dst in successors[src]
                if (start, dst) not in hops
            }
            hops |= {(start, node): distance for node in frontier}
    return hops


def expected_strong_components(edges):
    hops = search(edges)
    component_by_node = defaultdict(list)
    for source, target in hops:
        if (target, source) in hops:
            component_by_node[source].append(target)
    return [
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    ]


def generate_random_edges(num_nodes, num_edges):
    rng = Random(num_nodes)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


CHAIN_EDGES = list(pairwise(range(70)))
HUB_EDGES = [(-n, 0) for n in range(1, 30)] + [(0, 100 + n) for n in range(30)]
GRAPHS = {
    "empty": [],
    "loops and repeats": [(1, 1), (2, 3), (2, 3), (3, 2), (3, 4)],
    "long chain": CHAIN_EDGES,
    "hub before a chain": HUB_EDGES + CHAIN_EDGES[:4],
    "sparse": generate_random_edges(60, 70),
}


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_shortest_paths(frame, edges):
    expected = [(*pair, hops) for pair, hops in search(edges).items()]
    assert_rows_equal(paths.shortest_paths(frame(EDGE_SCHEMA, edges)), expected)


def test_finds_all_paths_through_large_hub(spark):
    edges_df = spark.range(1, 1601).selectExpr(
        "stack(2, -id, 0L, 0L, id) AS (source, target)"
    )
    assert_rows_equal(
        paths.shortest_paths(edges_df).groupBy("hops").count(),
        [(1, 3200), (2, 1600**2)],
    )


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_connected_components(frame, edges):
    symmetric_edges = [pair for a, b in edges if a != b for pair in ((a, b), (b, a))]
    result = describe_components(connected_components(frame(EDGE_SCHEMA, edges)))
    assert_rows_equal(result, expected_strong_components(symmetric_edges))


@pytest.mark.parametrize("name", ["empty", "loops and repeats", "sparse"])
def test_strong_components_on_small_graphs(frame, name):
    result = describe_components(
        strongly_connected_components(frame(EDGE_SCHEMA, GRAPHS[name]))
    )
    assert_rows_equal(result, expected_strong_components(GRAPHS[name]))


@pytest.mark.parametrize(
    "cheap_rows", [0, paths.CHEAP_ROWS], ids=["by labels", "by paths"]
)
def test_strong_components_on_long_cycle(frame, monkeypatch, cheap_rows):
    monkeypatch.setattr(paths, "CHEAP_ROWS", cheap_rows)
    edges = [
        *CHAIN_EDGES,
        (69, 0),
        (5, 80),
        (80, 81),
        (81, 80),
        (81, 82),
        (82, 82),
        (90, 3),
    ]
    assert_rows_equal(
        describe_components(strongly_connected_components(frame(EDGE_SCHEMA, edges))),
        expected_strong_components(edges),
    )


def test_strong_components_on_large_hub_avoid_materializing_all_pairs(spark):
    edges_df = spark.range(1, 50_000).selectExpr(
        "stack(2, 0L, id, id, 0L) AS (source, target)"
    )
    result = describe_components(strongly_connected_components(edges_df))
    assert_rows_equal(result.groupBy("smallest", "size").count(), [(0, 50_000, 50_000)])


def test_distances_have_no_depth_limit(frame):
    edges = [*CHAIN_EDGES, (69, 0), (2, 30), (100, 5)]
    expected = {
        node: hops for (start, node), hops in search(edges).items() if start == 0
    } | {0: 0}
    result = paths.distances_from(
        frame("node long", [(0,), (0,)]), frame(EDGE_SCHEMA, edges)
    )
    assert_rows_equal(result, list(expected.items()))


def test_each_path_is_written_once(frame, saved_rows):
    path_count = paths.shortest_paths(frame(EDGE_SCHEMA, CHAIN_EDGES)).count()
    assert sum(saved_rows()) == path_count


@pytest.mark.parametrize("hub_paths", [1, 4, spread.HUB_PATHS])
def test_downstream_counts_are_independent_of_hub_threshold(
    frame, monkeypatch, hub_paths
):
    monkeypatch.setattr(spread, "HUB_PATHS", hub_paths)
    edges = generate_random_edges(40, 75)
    distances = defaultdict(list)
    for (source, target), hops in search(edges).items():
        if source != target:
            distances[source].append(hops)
    result = spread.count_downstream_tables(
        frame("source_table long, target_table long", edges)
    )
    assert_rows_equal(
        result, [(source, len(hops), max(hops)) for source, hops in distances.items()]
    )


def test_downstream_counts_on_large_hub_avoid_materializing_all_pairs(
    spark, saved_rows
):
    # Each table linked to the hub also has a unique neighbor, so no two have the same edges.
    edges_expr = "stack(4, -id, 0L, 0L, id, -id, id + 100000, id + 200000, id)"
    lineage_df = spark.range(1, 50_001).selectExpr(
        f"{edges_expr} AS (source_table, target_table)"
    )
    result = (
        spread.count_downstream_tables(lineage_df)
        .groupBy("downstream_tables", "farthest_hops")
        .count()
    )
    assert_rows_equal(result, [(50_002, 2, 50_000), (50_000, 1, 1), (1, 1, 50_000)])
    assert max(saved_rows()) <= 200_000
