"""Recommend identities that a workspace is likely missing, based on similar workspaces.

Workspaces are clustered into communities by the rare identities they share. An identity's score for
a workspace is the fraction of the community that has it, plus the fraction of all workspaces that
do. All workspaces in a community share one ranking, so the exact top-k can be read from two ranked
lists without scoring every (workspace, identity) pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from rowfence.functions.ids import WORKSPACE_KEY
from rowfence.operators.joins import Lookup, join_lookup
from rowfence.operators.materialize import checkpointed
from rowfence.operators.ranges import explode_range
from rowfence.operators.ranking import running_totals, top_per_key
from rowfence.sources.assignments import GRANT_KEYS

_GLOBAL_LIST_KEY = "struct(BIGINT(NULL) AS community)"


def suggest_grants(account_mapping: DataFrame, top_k: int = 5) -> DataFrame:
    """Return (workspace_id, place, identity_name, score) for each workspace's top missing grants."""
    pairs, _ = checkpointed(account_mapping.select(*GRANT_KEYS).dropna().distinct())
    identities = Lookup.of(
        pairs.groupBy("identity_name").agg(
            expr("count(1) AS holders"),
            expr(f"min_by({WORKSPACE_KEY}, xxhash64({WORKSPACE_KEY})) AS nominee"),
        )
    )
    communities = _detect_communities(identities.join(pairs, "identity_name"))
    workspaces = Lookup.of(communities, most="coalesce(max(held), 0)")
    sort_order = [desc("score"), col("identity_name")]
    candidate_lists = _score_candidate_lists(pairs, workspaces, identities)
    ranked = Lookup.of(running_totals(candidate_lists, ["list", *sort_order], rank="1"))

    candidates = ranked.join(_candidate_ranks(workspaces, ranked.rows, top_k), "rank")
    scored = candidates.groupBy(*GRANT_KEYS).agg(expr("max(score) AS score"))
    missing_grants = scored.join(pairs, list(GRANT_KEYS), "anti")
    return top_per_key(missing_grants, [WORKSPACE_KEY], sort_order, top_k).select(
        WORKSPACE_KEY, "place", "identity_name", "score"
    )


def mark_granted(suggestions: DataFrame, later_entries: DataFrame) -> DataFrame:
    """Add `later_granted`: whether the suggested pair appears in `later_entries`."""
    granted = later_entries.selectExpr(*GRANT_KEYS, "true AS found").distinct()
    return suggestions.join(granted, list(GRANT_KEYS), "left").selectExpr(
        *suggestions.columns, "found IS NOT NULL AS later_granted"
    )


def _detect_communities(pairs: DataFrame) -> DataFrame:
    """Return (workspace_id, community, held), where `held` is the workspace's identity count.

    Each shared identity propagates one of its workspaces as a label (`nominee`) to all of them,
    weighted by the inverse of its workspace count. Each workspace takes the label with the highest
    total weight as its community.
    """
    votes = pairs.groupBy(WORKSPACE_KEY, "nominee").agg(
        expr("sum(CAST(IF(holders > 1, 1 / holders, 0) AS DECIMAL(8, 7))) AS weight"),
        expr("count(1) AS held"),
    )
    return votes.groupBy(WORKSPACE_KEY).agg(
        expr("max_by(nominee, struct(weight, nominee)) AS community"),
        expr("sum(held) AS held"),
    )


def _score_candidate_lists(
    pairs: DataFrame, workspaces: Lookup, identities: Lookup
) -> DataFrame:
    """Return (list, identity_name, score) for each community, plus a global list keyed by null."""
    global_share = f"holders / {max(workspaces.count, 1)}"
    sizes = workspaces.rows.groupBy("community").agg(expr("count(1) AS size"))
    counts = (
        workspaces.join(pairs, WORKSPACE_KEY)
        .groupBy("community", "identity_name")
        .count()
    )
    community_scores = identities.join(
        join_lookup(counts, sizes, "community"), "identity_name"
    ).selectExpr(
        "struct(community) AS list",
        "identity_name",
        f"count / size + {global_share} AS score",
    )
    return community_scores.union(
        identities.rows.selectExpr(_GLOBAL_LIST_KEY, "identity_name", global_share)
    )


def _candidate_ranks(workspaces: Lookup, ranked: DataFrame, top_k: int) -> DataFrame:
    """Return enough (workspace_id, rank) rows from both lists to find `top_k` missing grants."""
    rank_bounds = ranked.groupBy("list").agg(
        expr("min(rank) AS head"), expr("max(rank) AS tail")
    )
    list_keys = f"explode(array(struct(community), {_GLOBAL_LIST_KEY})) AS list"
    ranges = join_lookup(
        workspaces.rows.selectExpr(WORKSPACE_KEY, "held", list_keys),
        rank_bounds,
        "list",
    )
    end_rank = f"least(tail, head + held + {top_k} - 1)"
    max_length = workspaces.figures["most"] + top_k
    return explode_range(ranges, "head", end_rank, "rank", max_length).select(
        WORKSPACE_KEY, "rank"
    )
