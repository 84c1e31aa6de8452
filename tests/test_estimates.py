from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from rowfence.estimates import queries, similarity
from rowfence.estimates.expected_sql import DURATIONS_PER_SERVICE, EXACT_ACTORS_EXPOSED
from rowfence.estimates.similarity import find_similar_workspaces
from rowfence.estimates.summaries import estimate_exposed_actors
from tests.compare import assert_rows_equal, collect_sorted_rows, fetch_sql_rows

GRANT_SCHEMA = "workspace_id long, identity_name string"


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_exposed_actor_estimates_are_within_five_percent(spark, folder):
    estimated = collect_sorted_rows(
        queries.approx_actors_exposed_per_identity(spark, folder)
    )
    exact = fetch_sql_rows(EXACT_ACTORS_EXPOSED, folder)
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert [row[2] for row in estimated] == pytest.approx(
        [row[2] for row in exact], rel=0.05
    )


def test_counts_actor_once_across_large_workspaces(spark, frame):
    audit_log_df = spark.range(300_000).selectExpr(
        "id % 3 AS workspace_id", "STRING(id div 2) AS actor_name"
    )
    exposed_df = estimate_exposed_actors(
        audit_log_df, frame(GRANT_SCHEMA, [(n, "ann") for n in range(3)])
    )
    assert exposed_df.first().actors == pytest.approx(150_000, rel=0.05)


def test_latency_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    estimated = collect_sorted_rows(queries.approx_restricted_latency(spark, folder))
    exact = {
        (key, service): ms
        for key, service, ms in fetch_sql_rows(DURATIONS_PER_SERVICE, folder)
    }
    assert len(estimated) == len(exact)
    for key, service, event_count, *quantiles in estimated:
        durations = exact[key, service]
        assert event_count == len(durations)
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            assert value in durations
            assert (
                sum(ms < value for ms in durations)
                <= (probability + 0.01) * event_count
            )
            assert (
                sum(ms <= value for ms in durations)
                >= (probability - 0.01) * event_count
            )


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5)])
def test_finds_all_pairs_meeting_jaccard_threshold(frame, threshold):
    rng = Random(3)
    sets = {key: {0, *rng.sample(range(16), rng.randint(2, 12))} for key in range(120)}
    sets |= {200: sets[0], 201: sets[0], 202: sets[1]}
    expected = [
        (a, b, overlap, overlap / union_size)
        for a, b in combinations([key for key in sets if len(sets[key]) >= 5], 2)
        if Fraction(
            overlap := len(sets[a] & sets[b]), union_size := len(sets[a] | sets[b])
        )
        >= threshold
    ]
    grants = [(key, str(name)) for key, names in sets.items() for name in names]
    assert expected
    assert_rows_equal(
        find_similar_workspaces(frame(GRANT_SCHEMA, grants * 2), threshold), expected
    )


@pytest.mark.parametrize(
    ("threshold", "smallest"), [(Fraction(1, 2), 5), (Fraction(1, 3), 1)]
)
def test_finds_all_similar_pairs_with_skewed_set_sizes(frame, threshold, smallest):
    rng, sets = Random(4), {}
    for key in range(150):
        pool_size = int(1.035**key) + 2
        sets[key] = set(
            rng.sample(range(pool_size), rng.randint(pool_size // 2, pool_size))
        )
    expected = [
        (a, b, overlap, overlap / union_size)
        for a, b in combinations([key for key in sets if len(sets[key]) >= smallest], 2)
        if Fraction(
            overlap := len(sets[a] & sets[b]), union_size := len(sets[a] | sets[b])
        )
        >= threshold
    ]
    grants_df = frame(
        GRANT_SCHEMA,
        [(key, str(name)) for key, names in sets.items() for name in names],
    )
    assert_rows_equal(find_similar_workspaces(grants_df, threshold, smallest), expected)


def test_prunes_candidate_pairs_even_without_rare_identities(frame, monkeypatch):
    rng = Random(0)
    candidate_counts = []
    original_verified = similarity._verified
    grants = [
        (key, str(name)) for key in range(2000) for name in rng.sample(range(200), 10)
    ]

    def verification_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verified(candidates_df, *args)

    monkeypatch.setattr(similarity, "_verified", verification_spy)
    assert find_similar_workspaces(frame(GRANT_SCHEMA, grants)).isEmpty()
    assert candidate_counts[0] < 10_000
