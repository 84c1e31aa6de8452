"""Mine roles that could replace individual grants.

A role is a set of workspaces with a set of readers. A reader may hold many roles and a workspace
may be in many. Candidate roles are the workspace sets granted to individual identities. A reader is
eligible for those that are subsets of its own grant set or that of one of its groups, so the roles
may leave some access uncovered but never widen it.

Minimizing the number of roles is a set cover problem, solved greedily with many selections per
iteration (Blelloch, Peng and Tangwongsan, "Linear-work greedy parallel approximate set cover and
variants", 2011).
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from rowfence.access.policy import AccessPolicy
from rowfence.access.reach import CompactAccessMatrix, expand_grants_to_readers
from rowfence.functions.ids import WORKSPACE_KEY
from rowfence.functions.sets import set_fingerprint
from rowfence.operators.containment import find_containments
from rowfence.operators.joins import Lookup, join_lookup, join_many_to_many, join_skewed
from rowfence.operators.materialize import LoopState, written
from rowfence.operators.ranking import running_totals
from rowfence.session import run_concurrently

# An access matrix cell represents `weight` (reader, workspace) pairs with the same candidate roles.
_CELL_KEYS = ["holder", WORKSPACE_KEY]
_TOTAL_COVERED_PAIRS_SQL = "coalesce(sum(pairs_explained), 0)"


def mine_roles(policy: AccessPolicy, coverage: float = 0.95) -> DataFrame:
    """Return roles that cover at least `coverage` of all (reader, workspace) pairs, largest first.

    The result has one row per role and member; `member_kind` indicates whether `workspace_id` or
    `reader_name` is set. `pairs_explained` counts the pairs attributed to the role, with each pair
    attributed to only one role. `coverage` is the cumulative share of pairs through this role.
    """
    matrix = CompactAccessMatrix.of(policy)
    grant_sets, identity_sets = _build_grant_sets(matrix.grants)
    containments, _ = written(
        find_containments(grant_sets.toDF("name", "member")).toDF("role", "bundle")
    )
    reader_sets, _ = written(
        expand_grants_to_readers(policy, identity_sets, matrix.memberships, join_lookup)
    )
    cells, _ = written(
        _build_role_candidates(matrix, reader_sets, containments, grant_sets)
    )

    total_pairs = (
        cells.select(*_CELL_KEYS, "weight")
        .distinct()
        .groupBy()
        .sum("weight")
        .first()[0]
        or 0
    )
    selected_roles = _greedy_cover(cells, coverage * total_pairs)
    ranked = running_totals(
        selected_roles,
        [desc("pairs_explained"), "role"],
        role_id="1",
        so_far="pairs_explained",
    )
    required_roles = Lookup.of(
        ranked.filter(f"so_far - pairs_explained < {coverage * total_pairs}")
    )
    assignments = join_many_to_many(
        reader_sets, required_roles.join(containments, "role", "semi"), "bundle"
    )
    readers = assignments.select("role", "reader_name").distinct()
    members = grant_sets.unionByName(readers, allowMissingColumns=True)
    return required_roles.join(members, "role").selectExpr(
        "role_id",
        f"IF({WORKSPACE_KEY} IS NULL, 'reader', 'workspace') AS member_kind",
        WORKSPACE_KEY,
        "reader_name",
        "pairs_explained",
        f"try_divide(so_far, {total_pairs}) AS coverage",
    )


def _build_grant_sets(grants: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return distinct grant sets as (role, workspace_id) and an (identity_name, bundle) mapping."""
    fingerprints, _ = written(
        grants.groupBy("identity_name").agg(set_fingerprint(WORKSPACE_KEY).alias("set"))
    )
    set_names = fingerprints.groupBy("set").agg(expr("min(identity_name) AS bundle"))
    identity_sets = join_lookup(fingerprints, set_names, "set").drop("set")
    representatives = identity_sets.filter("identity_name = bundle")
    grant_sets = join_skewed(grants, representatives, ["identity_name"]).selectExpr(
        "bundle AS role", WORKSPACE_KEY
    )
    return written(grant_sets)[0], identity_sets


def _build_role_candidates(
    matrix: CompactAccessMatrix,
    reader_sets: DataFrame,
    containments: DataFrame,
    grant_sets: DataFrame,
) -> DataFrame:
    """Return (holder, workspace_id, weight, role) for each cell and candidate role that covers it.

    Readers with the same grant sets are merged into one equivalence class. Access granted only
    through broad groups is attributed to their cohort. Both give the same totals as enumerating
    every pair.
    """
    narrow_sets = matrix.broad.join(reader_sets, "group_name", "anti")[
        "reader_name", "bundle"
    ].distinct()
    reader_classes, _ = written(
        narrow_sets.groupBy("reader_name")
        .agg(set_fingerprint("bundle").alias("bundles"))
        .join(matrix.cohorts, "reader_name", "left")
        .groupBy("bundles", "cohort")
        .agg(expr("min(reader_name) AS reader_name"), expr("count(1) AS weight"))
        .drop("bundles")
    )

    def expand_candidates(holder_sets: DataFrame) -> DataFrame:
        roles = (
            join_many_to_many(holder_sets, containments, "bundle")
            .drop("bundle")
            .distinct()
        )
        return join_many_to_many(written(roles)[0], grant_sets, "role")

    def select_cells(df: DataFrame, holder_expr: str) -> DataFrame:
        return df.selectExpr(
            f"{holder_expr} AS holder", WORKSPACE_KEY, "weight", "role"
        )

    class_candidates = expand_candidates(
        reader_classes.join(narrow_sets, "reader_name")
    )
    if not matrix.broad.count:
        return select_cells(class_candidates, "reader_name")

    broad_sets = matrix.broad.join(reader_sets, "group_name", "semi").join(
        matrix.cohorts, "reader_name"
    )
    cohort_candidates = expand_candidates(broad_sets["cohort", "bundle"].distinct())
    join_keys = ["cohort", WORKSPACE_KEY]
    class_cells = class_candidates.drop("role").distinct()
    class_weights = class_cells.groupBy(*join_keys).agg(expr("sum(weight) AS taken"))
    cohort_remainder = (
        join_lookup(
            cohort_candidates, matrix.cohorts.groupBy("cohort").count(), "cohort"
        )
        .join(class_weights, join_keys, "left")
        .withColumn("weight", expr("count - coalesce(taken, 0)"))
        .filter("weight > 0")
    )
    class_candidates = class_candidates.unionByName(
        join_skewed(class_cells, cohort_candidates, join_keys)
    ).distinct()
    return select_cells(class_candidates, "'reader ' || reader_name").union(
        select_cells(cohort_remainder, "to_json(cohort)")
    )


def _greedy_cover(cells: DataFrame, pairs_to_cover: float) -> DataFrame:
    """Select roles iteratively until `pairs_to_cover` is reached; return (role, pairs_explained).

    Each uncovered cell votes for its candidate role that covers the most uncovered pairs. A role is
    selected if it wins at least half of the pairs it could cover, which the largest always does.
    """
    selected_roles = [cells.selectExpr("role", "weight AS pairs_explained").limit(0)]
    state = LoopState(cells.sparkSession)
    while pairs_to_cover > 0:
        gains = Lookup.of(cells.groupBy("role").agg(expr("sum(weight) AS gain")))
        qualifying_roles = _tally_role_votes(cells, gains).filter(
            "2 * pairs_explained >= gain"
        )
        new_roles = Lookup.of(qualifying_roles.select("role", "gain"))
        role_coverage, (cells, _) = run_concurrently(
            cells.sparkSession,
            partial(
                Lookup.of,
                _tally_role_votes(cells, new_roles).drop("gain"),
                pairs=_TOTAL_COVERED_PAIRS_SQL,
            ),
            partial(
                state.advance,
                cells.join(new_roles.join(cells, "role", "semi"), _CELL_KEYS, "anti"),
            ),
        )
        selected_roles.append(role_coverage.rows)
        pairs_to_cover -= role_coverage.figures["pairs"]
    return reduce(DataFrame.union, selected_roles)


def _tally_role_votes(cells: DataFrame, gains: Lookup) -> DataFrame:
    """Assign each cell to its highest-gain role in `gains`; return (role, gain, pairs_explained)."""
    best_role = expr("max(struct(gain, role)) AS pick")
    votes = gains.join(cells, "role").groupBy(*_CELL_KEYS, "weight").agg(best_role)
    return votes.groupBy("pick.role", "pick.gain").agg(
        expr("sum(weight) AS pairs_explained")
    )
