"""Set containment joins for sets stored as one row per member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowfence.operators.joins import join_lookup, join_many_to_many, build_lookups
from rowfence.operators.materialize import written
from rowfence.operators.ranking import top_per_key

# Sets up to this size are collected into a single row. The threshold does not affect results.
SMALL_SET = 16


def find_containments(members_df: DataFrame) -> DataFrame:
    """Return all (inner, outer) pairs where inner is a subset of outer.

    The input must contain distinct (name, member) rows. Every set is a subset of itself.

    Each set is compared only with sets that contain its two least frequent members. Small candidate
    supersets are joined on their exploded member pairs; large ones on one member at a time.
    """
    sizes, frequencies = build_lookups(
        members_df.groupBy("name").agg(expr("count(1) AS size")),
        members_df.groupBy("member").agg(expr("count(1) AS frequency")),
    )
    enriched_df = sizes.join(frequencies.join(members_df, "member"), "name")
    rows, metrics = written(enriched_df, most="max(size)")
    rarest_first = expr(
        "sort_array(collect_list(struct(frequency, member))).member AS members"
    )
    small_sets_df = (
        rows.filter(f"size <= {SMALL_SET}").groupBy("name").agg(rarest_first)
    )
    containments_df = _find_small_set_containments(written(small_sets_df)[0])
    if (metrics["most"] or 0) <= SMALL_SET:
        return containments_df
    rarest_by_set = top_per_key(rows, ["name"], ["frequency", "member"], 2).groupBy(
        "name", "size"
    )
    return containments_df.union(
        _find_large_set_containments(rows, rarest_by_set.agg(rarest_first))
    )


def _find_small_set_containments(sets_df: DataFrame) -> DataFrame:
    inner_df = sets_df.selectExpr(
        "name AS inner", "members AS needed", "slice(members, 1, 2) AS anchor"
    )
    suffix_expr = "slice(members, place + 1, size(members))"
    pairs_expr = f"transform({suffix_expr}, other -> array_distinct(array(one, other)))"
    outer_df = sets_df.selectExpr(
        "*", "posexplode(members) AS (place, one)"
    ).selectExpr("name AS outer", "members", f"explode({pairs_expr}) AS anchor")
    candidates_df = join_many_to_many(inner_df, outer_df, "anchor")
    return candidates_df.filter("size(array_except(needed, members)) = 0").select(
        "inner", "outer"
    )


def _find_large_set_containments(rows: DataFrame, anchors_df: DataFrame) -> DataFrame:
    outer_df = rows.filter(f"size > {SMALL_SET}").selectExpr(
        "name AS outer", "member", "size AS room"
    )
    inner_df = anchors_df.selectExpr(
        "name AS inner",
        "size",
        "members[0] AS member",
        "element_at(members, -1) AS second",
    )
    candidates_df, _ = written(
        join_many_to_many(inner_df, outer_df, "member")
        .filter("size <= room")
        .selectExpr("inner", "outer", "second AS member")
        .join(outer_df, ["outer", "member"], "semi")
        .drop("member")
    )
    required_df = join_many_to_many(
        candidates_df, rows.selectExpr("name AS inner", "member"), "inner"
    )
    unmatched_df = (
        required_df.join(outer_df, ["outer", "member"], "anti")
        .select("inner", "outer")
        .distinct()
    )
    return join_lookup(candidates_df, unmatched_df, ["inner", "outer"], "anti")
