"""Set similarity join over the identities granted access to each workspace.

Candidates are generated with prefix and positional filtering (Xiao et al., "Efficient similarity
joins for near duplicate detection", 2008), which has no false negatives. With identities sorted by
ascending frequency, two similar sets must share several identities in their prefixes. Prefixes are
hashed into few enough buckets that three shared identities must land in the same one, and sets are
joined on those triples, which are selective even when individual identities are not. An identity
with access to nearly every workspace sorts last and appears in no triple.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from rowfence.functions.ids import WORKSPACE_KEY
from rowfence.functions.sets import set_fingerprint
from rowfence.operators.joins import Lookup, join_many_to_many, build_lookups
from rowfence.operators.materialize import checkpointed, written

# Number of hash values used to break ties between identities of similar frequency.
_TIERS_PER_FREQUENCY = 1024
_SIGNATURE_SIZE = 3
# High enough that some bucket has a signature, low enough to skip a set's most frequent identities.
_OVERLAP_PER_PART = 3


def find_similar_workspaces(
    grants: DataFrame, threshold: Fraction = Fraction(1, 2), min_identities: int = 5
) -> DataFrame:
    """Return all workspace pairs whose Jaccard similarity is at least `threshold`.

    Workspaces with fewer than `min_identities` identities are excluded. Identical sets are
    deduplicated before the search and represented by their minimum workspace id (`leader`).
    """
    grants, _ = checkpointed(grants.select(WORKSPACE_KEY, "identity_name").distinct())
    fingerprints, frequencies = build_lookups(
        grants.groupBy(WORKSPACE_KEY)
        .agg(set_fingerprint("identity_name").alias("fingerprint"))
        .filter(f"fingerprint.size >= {min_identities}"),
        grants.groupBy("identity_name").agg(expr("count(1) AS frequency")),
    )
    leaders = Lookup.of(
        fingerprints.rows.groupBy("fingerprint").agg(
            expr(f"min({WORKSPACE_KEY}) AS leader")
        )
    )
    tier_sql = f"struct(ceil(4 * log2(frequency)), pmod(hash(identity_name), {_TIERS_PER_FREQUENCY}))"
    leader_grants = leaders.join(
        fingerprints.join(grants, WORKSPACE_KEY), "fingerprint"
    ).filter(f"{WORKSPACE_KEY} = leader")
    members, _ = checkpointed(
        frequencies.join(leader_grants, "identity_name").selectExpr(
            "leader", "fingerprint.size", "identity_name", f"{tier_sql} AS tier"
        )
    )

    candidates, _ = written(_find_candidate_pairs(members, threshold, min_identities))
    similar_pairs = _verified(candidates, members, threshold)
    identical_pairs = leaders.rows.selectExpr(
        "leader", "leader", "fingerprint.size", "1D"
    )
    workspaces_by_leader = leaders.join(fingerprints.rows, "fingerprint").select(
        "leader", WORKSPACE_KEY
    )
    return _expand_to_workspace_pairs(
        similar_pairs.union(identical_pairs), workspaces_by_leader
    )


def _expand_to_workspace_pairs(
    set_pairs: DataFrame, workspaces_by_leader: DataFrame
) -> DataFrame:
    """Expand each pair of similar sets into all pairs of workspaces that have those sets."""
    set_pairs, _ = checkpointed(set_pairs)
    left_expanded, _ = checkpointed(
        join_many_to_many(set_pairs, workspaces_by_leader.toDF("small", "one"), "small")
    )
    pairs = join_many_to_many(
        left_expanded, workspaces_by_leader.toDF("large", "other"), "large"
    )
    return pairs.filter("small <> large OR one < other").selectExpr(
        "least(one, other) AS workspace_a",
        "greatest(one, other) AS workspace_b",
        "shared_identities",
        "similarity",
    )


def _find_candidate_pairs(
    members: DataFrame, threshold: Fraction, min_set_size: int
) -> DataFrame:
    """Return (small, large, total) pairs that share a signature and pass the positional filter."""
    min_overlap = ceil(2 * threshold / (1 + threshold) * max(min_set_size, 1))
    signatures, _ = written(
        _generate_signatures(members, threshold, min(min_overlap, _SIGNATURE_SIZE))
    )
    small_set_signatures = signatures.filter("as_smaller").selectExpr(
        "signature",
        "leader AS small",
        "size AS small_size",
        "most_shared AS small_most",
    )
    large_set_signatures = signatures.selectExpr(
        "signature", "leader AS large", "size", "most_shared"
    )
    return (
        join_many_to_many(small_set_signatures, large_set_signatures, "signature")
        .filter("small_size < size OR (small_size = size AND small < large)")
        .withColumn("total", expr("small_size + size"))
        .filter(
            _meets_threshold_sql(
                "least(small_size, small_most, most_shared)", threshold
            )
        )
        .select("small", "large", "total")
        .distinct()
    )


def _generate_signatures(
    members: DataFrame, threshold: Fraction, signature_size: int
) -> DataFrame:
    """Hash each combination of `signature_size` prefix identities in the same bucket of a set.

    The smaller set of a pair determines the bucket count (`parts`), so each set emits signatures
    for every count a similar set could use. The first (signature_size - 1) * parts + 1 shared
    identities always contain a signature. `most_shared` is an upper bound on the overlap of any
    pair whose guaranteed signature is the one in that row.
    """
    num, denom = threshold.as_integer_ratio()

    def ceil_fraction_sql(size: str, numerator: int, denominator: int) -> str:
        return f"(({size} * {numerator} + {denominator - 1}) DIV {denominator})"

    def log2_buckets_sql(size: str) -> str:
        return f"length(bin({ceil_fraction_sql(size, 2 * num, denom + num)} DIV {_OVERLAP_PER_PART})) - 1"

    # Compute positions per tier, which bounds the window size even for the largest set.
    suffix_size = F.sum("count").over(
        Window.partitionBy("leader").orderBy(desc("tier"))
    )
    tiers = members.groupBy("leader", "tier").count().withColumn("rest", suffix_size)
    exponents_sql = f"sequence({log2_buckets_sql(ceil_fraction_sql('size', num, denom))}, {log2_buckets_sql('size')})"
    prefix_buckets = (
        members.join(tiers, ["leader", "tier"])
        .withColumn(
            "parts",
            expr(f"explode(transform({exponents_sql}, log -> shiftleft(1L, log)))"),
        )
        .withColumn("most_shared", expr(f"rest + {signature_size - 1} * parts"))
        .filter(f"most_shared >= {ceil_fraction_sql('size', num, denom)}")
        .groupBy(
            "leader",
            "size",
            expr("parts + pmod(xxhash64(identity_name), parts) AS part"),
        )
        .agg(
            expr(
                "sort_array(collect_list(struct(identity_name, most_shared))) AS later"
            )
        )
    )
    signatures = prefix_buckets.selectExpr(
        "leader", "size", "part AS signature", "size AS most_shared", "later"
    )
    for _ in range(signature_size):
        signatures = signatures.selectExpr(
            "*", "posexplode(later) AS (place, next)"
        ).selectExpr(
            "leader",
            "size",
            "xxhash64(signature, next.identity_name) AS signature",
            "least(most_shared, next.most_shared) AS most_shared",
            "slice(later, place + 2, size(later)) AS later",
        )
    eligible_as_smaller = expr(
        f"most_shared >= {ceil_fraction_sql('size', 2 * num, denom + num)}"
    )
    return signatures.drop("later").withColumn("as_smaller", eligible_as_smaller)


def _verified(
    candidates: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return (small, large, shared_identities, similarity) for candidates that meet `threshold`."""
    members = members.select("leader", "identity_name")
    return (
        join_many_to_many(candidates, members.toDF("small", "identity_name"), "small")
        .join(
            members.toDF("large", "identity_name"), ["large", "identity_name"], "semi"
        )
        .groupBy("small", "large", "total")
        .agg(expr("count(1) AS shared"))
        .filter(_meets_threshold_sql("shared", threshold))
        .selectExpr(
            "small",
            "large",
            "shared AS shared_identities",
            "shared / (total - shared) AS similarity",
        )
    )


def _meets_threshold_sql(overlap: str, threshold: Fraction) -> str:
    """Return the Jaccard threshold predicate for two sets whose sizes sum to `total`."""
    num, denom = threshold.as_integer_ratio()
    return f"{overlap} * {denom + num} >= total * {num}"
