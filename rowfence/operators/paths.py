"""Shortest paths over edge lists with `source` and `target` columns.

Every loop runs to convergence with no depth limit. Each iteration appends only its new paths to
shared storage, so neither the query plan nor the cost of executor loss grows with the iterations.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowfence.operators.joins import join_many_to_many
from rowfence.operators.materialize import AppendOnlyTable, written

# Row budget for one path expansion: a fixed base plus an allowance per edge.
CHEAP_ROWS = 5_000_000
CHEAP_ROWS_PER_EDGE = 64

# Use path doubling while the frontier has at most this many paths per edge.
_LEAP_DENSITY = 4
# Skip skew detection for joins that cannot produce more than this many rows.
_ONE_TASK_PAIRS = 10_000_000
# Most single-source searches finish within this many levels; only deeper ones use multi-hop steps.
_SINGLE_STEPS = 8


class KnownPaths:
    """All shortest paths of up to `radius` edges, stored in `rows` as (source, target, hops)."""

    def __init__(self, edges: DataFrame):
        self.edges, metrics = written(
            edges.distinct().selectExpr("source", "target", "1 AS hops")
        )
        self.rows, self.radius = self.edges, 1
        self._count = self._edge_count = self._longest_count = metrics["count"]
        self._longer = AppendOnlyTable(edges.sparkSession)

    @property
    def complete(self) -> bool:
        return self._longest_count == 0

    def grow(self) -> None:
        """Extend the frontier: the paths whose length equals `radius`.

        A small frontier is extended by all known paths (path doubling), so a chain of n edges takes
        log n iterations. In a dense graph this would produce many duplicate pairs, so the frontier
        is extended by single edges instead.
        """
        use_doubling = self._longest_count <= _LEAP_DENSITY * self._edge_count
        frontier = self.rows.filter(f"hops = {self.radius}").selectExpr(
            "source", "target AS via"
        )
        extensions = (self.rows if use_doubling else self.edges).withColumnRenamed(
            "source", "via"
        )
        is_small = self._longest_count * self._count <= _ONE_TASK_PAIRS
        joined = (DataFrame.join if is_small else join_many_to_many)(
            frontier, extensions, "via"
        )
        candidates = joined.selectExpr(
            "source", "target", f"hops + {self.radius} AS hops"
        )
        self.radius += self.radius if use_doubling else 1
        multi_hop_paths, metrics = self._longer.add(
            _find_new_paths(candidates, self.rows),
            longest=f"count_if(hops = {self.radius})",
        )
        self.rows = self.edges.union(multi_hop_paths)
        self._count, self._longest_count = (
            self._count + metrics["count"],
            metrics["longest"],
        )

    def grows_cheaply(self) -> bool:
        """Return whether `grow` is sure to fit the row budget; high-degree nodes can exceed it."""
        nodes = self.rows.selectExpr(
            "stack(2, source, true, target, false) AS (node, leaves)"
        )
        fanout = expr("DOUBLE(count_if(leaves)) * count_if(NOT leaves) AS through")
        max_rows = (
            nodes.groupBy("node")
            .agg(fanout)
            .selectExpr("coalesce(sum(through), 0)")
            .first()
        )
        return max_rows[0] <= CHEAP_ROWS + CHEAP_ROWS_PER_EDGE * self._edge_count


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return (source, target, hops) for every pair connected by a path of one or more edges.

    A node is its own target only if it lies on a cycle.
    """
    paths = KnownPaths(edges)
    while not paths.complete:
        paths.grow()
    return paths.rows


def distances_from(start: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `node` reachable from `start` with its distance in `hops` (0 for start nodes).

    Any other columns of `start` identify independent searches.
    """
    paths = KnownPaths(edges)
    table = AppendOnlyTable(edges.sparkSession)
    visited, metrics = table.add(
        start.distinct().selectExpr("*", "0 AS hops"), rim="count(1)"
    )
    join_fn = join_many_to_many if len(start.columns) > 1 else DataFrame.join
    depth = 0
    for iteration in count():
        if metrics["rim"] == 0:
            break
        if iteration >= _SINGLE_STEPS and paths.grows_cheaply():
            paths.grow()
        frontier = (
            visited.filter(f"hops = {depth}")
            .drop("hops")
            .withColumnRenamed("node", "source")
        )
        candidates = join_fn(frontier, paths.rows, "source").withColumnRenamed(
            "target", "node"
        )
        candidates = candidates.selectExpr(*start.columns, f"hops + {depth} AS hops")
        depth += paths.radius
        visited, metrics = table.add(
            _find_new_paths(candidates, visited), rim=f"count_if(hops = {depth})"
        )
    return visited


def _find_new_paths(paths: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Return the shortest of `paths` for each combination of endpoints not in `known_paths`."""
    keys = [name for name in paths.columns if name != "hops"]
    return (
        paths.groupBy(*keys)
        .agg(expr("min(hops) AS hops"))
        .join(known_paths, keys, "anti")
    )
