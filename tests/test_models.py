from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product
from math import isfinite, log, log2
from random import Random
from statistics import fmean

import pytest
from pyspark.sql.functions import desc, expr

from rowfence.access import reach
from rowfence.expected_sql import matrix
from rowfence.models import habits, peers, queries
from rowfence.models.denials import predict_denials
from rowfence.models.expected_sql import DENIAL_RATE_BASELINE, POPULARITY_BASELINE_HITS
from rowfence.models.roles import mine_roles
from rowfence.models.suggestions import suggest_grants
from rowfence.models.trends import fit_usage_trends
from rowfence.operators import materialize, partitions
from rowfence.session import BROADCAST_BYTES
from rowfence.sources.dataset import Dataset
from tests.compare import (
    assert_rows_equal,
    collect_sorted_rows,
    count_shuffled_rows,
    fetch_sql_rows,
)


def log_loss(predictions):
    return fmean(-log(prob if denied else 1 - prob) for _, denied, prob in predictions)


def test_denial_model_beats_historical_rate_baseline(spark, sample_dir):
    predictions = collect_sorted_rows(
        queries.predict_denied_requests(spark, sample_dir)
    )
    baseline = fetch_sql_rows(DENIAL_RATE_BASELINE, sample_dir)
    assert [row[:2] for row in predictions] == [row[:2] for row in baseline]
    assert log_loss(predictions) < log_loss(baseline)


def test_denial_predictions_have_no_label_leakage(spark, awkward_dir):
    data = Dataset(spark, awkward_dir)
    cutoff = datetime(2025, 3, 1)
    denied_after_cutoff = expr(
        f"IF(event_time < '{cutoff}' OR status_code IS NULL, status_code, 403)"
    )
    original_probs, relabeled_probs = (
        [
            prob
            for *_, prob in collect_sorted_rows(
                predict_denials(audit_log, data.policy(), cutoff)
            )
        ]
        for audit_log in (
            data["audit_log"],
            data["audit_log"].withColumn("status_code", denied_after_cutoff),
        )
    )
    assert original_probs == pytest.approx(relabeled_probs)
    assert 0 < min(original_probs) < max(original_probs) < 1


@pytest.mark.parametrize("denials", [0, 3, 8])
def test_prediction_for_identical_requests_approximates_historical_rate(
    dataset, denials
):
    def make_request(event_id, event_time, status):
        return (
            event_id,
            7,
            event_time,
            event_time,
            "ann",
            None,
            "sql",
            "read",
            status,
            1,
            None,
        )

    history = [
        make_request(n, datetime(2025, 1, 1), 403 if n < denials else 200)
        for n in range(8)
    ]
    data = dataset(audit_log=[*history, make_request(8, datetime(2025, 1, 2), 200)])
    predictions_df = predict_denials(
        data["audit_log"], data.policy(), datetime(2025, 1, 2)
    )
    assert collect_sorted_rows(predictions_df) == [
        (8, False, pytest.approx((denials + 1) / 10, abs=0.03))
    ]


def test_grant_suggestions_beat_popularity_baseline(spark, sample_dir):
    hits = (
        queries.recommend_workspace_grants(spark, sample_dir)
        .filter("later_granted")
        .count()
    )
    [(baseline_hits,)] = fetch_sql_rows(POPULARITY_BASELINE_HITS, sample_dir)
    assert hits >= 5 * baseline_hits > 0


def test_suggests_up_to_five_new_identities_per_workspace(frame):
    existing_grants = {1: "abcdefghij", 2: "abcdefgh", 3: "ab", 4: "j", 5: "bcj"}
    pairs = [(key, name) for key, names in existing_grants.items() for name in names]
    edge_cases = [(None, "z"), (6, None), pairs[0]]
    suggestions = collect_sorted_rows(
        suggest_grants(
            frame("workspace_id long, identity_name string", pairs + edge_cases)
        )
    )
    assert Counter(key for key, *_ in suggestions) == {2: 2, 3: 5, 4: 5, 5: 5}
    for key in (2, 3, 4, 5):
        _, ranks, names, scores = zip(*(row for row in suggestions if row[0] == key))
        assert ranks == tuple(range(1, len(ranks) + 1))
        assert len(set(names) - set(existing_grants[key])) == len(names)
        assert list(scores) == sorted(scores, reverse=True)


def test_single_day_usage_trend_has_zero_slope(frame):
    schema = "workspace_id string, sku_name string, usage_start_time date, usage_quantity decimal"
    usage_df = frame(
        schema, [("7", "SQL", date(2025, 1, 1), Decimal(n)) for n in (3, -1)]
    )
    assert_rows_equal(fit_usage_trends(usage_df), [("7", "SQL", 0.0, 60.0)])


def get_grants_by_role(roles_df):
    """Map each role to the set of (reader, workspace) pairs it grants."""
    members = defaultdict(lambda: defaultdict(list))
    for role, kind, workspace, reader, *_ in collect_sorted_rows(roles_df):
        members[role][kind].append(workspace if kind == "workspace" else reader)
    return {
        role: set(product(by_kind["reader"], by_kind["workspace"]))
        for role, by_kind in members.items()
    }


@pytest.mark.parametrize("broad_factor", [2, reach.BROAD_FACTOR])
def test_roles_cover_most_access_without_adding_grants(
    spark, monkeypatch, awkward_dir, broad_factor
):
    monkeypatch.setattr(reach, "BROAD_FACTOR", broad_factor)
    existing_grants = set(fetch_sql_rows(f"FROM {matrix()}", awkward_dir))
    role_grants = set().union(
        *get_grants_by_role(queries.mine_access_roles(spark, awkward_dir)).values()
    )
    assert role_grants <= existing_grants
    assert len(role_grants) >= 0.95 * len(existing_grants)


def test_overlapping_roles_are_recovered_from_direct_grants(dataset):
    expected_roles = [{1, 2, 3, 4}, {4, 5, 6}, {7, 8, 9}]
    role_assignments = [[0], [1], [2], [0, 1], [1, 2], [0, 2]] * 5
    grants = [
        (str(workspace), f"user{user_id}")
        for user_id, user_roles in enumerate(role_assignments)
        for role in user_roles
        for workspace in expected_roles[role]
    ]
    roles = get_grants_by_role(
        mine_roles(dataset(custom_mapping=grants).policy(), coverage=1)
    )
    assert (
        sorted(({key for _, key in pairs} for pairs in roles.values()), key=min)
        == expected_roles
    )


@pytest.mark.parametrize("workspaces", [35, 36])
def test_mines_one_role_per_group_regardless_of_workspace_count(dataset, workspaces):
    data = dataset(
        custom_mapping=[(str(n), f"group{n % 6}") for n in range(6 * workspaces)],
        group_members=[
            (f"group{g}", f"user{n}")
            for n in range(630)
            for g in range(6)
            if (n % 63 + 1) >> g & 1
        ],
    )
    summary_df = mine_roles(data.policy()).selectExpr(
        "count(DISTINCT role_id)", "max(coverage)"
    )
    assert_rows_equal(summary_df, [(6, 1.0)])


def test_roles_are_independent_of_broad_group_threshold(
    spark, monkeypatch, awkward_dir
):
    expected = collect_sorted_rows(queries.mine_access_roles(spark, awkward_dir))
    for factor in (0, 2):
        monkeypatch.setattr(reach, "BROAD_FACTOR", factor)
        assert (
            collect_sorted_rows(queries.mine_access_roles(spark, awkward_dir))
            == expected
        )


def test_role_mining_avoids_pairwise_comparison_on_sparse_grants(dataset, saved_rows):
    rng = Random(0)
    grants = [
        (str(key), f"user{n}") for n in range(2000) for key in rng.sample(range(100), 5)
    ]
    mine_roles(dataset(custom_mapping=grants).policy())
    assert max(saved_rows()) <= len(grants)


def test_off_hours_access_to_unusual_workspace_scores_highest(dataset):
    def make_daily_events(actor, day_offset, workspace, hour=10, action="read"):
        event_time = datetime(2025, 1, 1, hour) + timedelta(days=day_offset)
        return [
            (
                workspace,
                event_time,
                event_time,
                actor,
                None,
                "sql",
                action,
                200,
                1,
                None,
            )
        ] * 5

    usual_workspaces = {"ann": 1, "bob": 1, "cy": 2, "dee": 3}
    normal = [
        make_daily_events(actor, n, workspace)
        for actor, workspace in usual_workspaces.items()
        for n in range(20)
    ]
    anomalous = [
        make_daily_events("ann", 20, 3, 3, "export"),
        make_daily_events("bob", 20, 3),
        make_daily_events("bob", 21, 2),
    ]
    events = [(n, *event) for n, event in enumerate(sum(normal + anomalous, []))]
    data = dataset(
        audit_log=events + events[-7:],
        group_members=[("team", name) for name in ("ann", "bob", "cy")],
        custom_mapping=[("1", "team"), ("2", "team")],
    )
    scored_df = habits.score_days(data["audit_log"], data.policy()).sort(desc("score"))
    assert [tuple(row[:4]) for row in scored_df.take(3)] == [
        ("ann", date(2025, 1, 21), 5, 5),
        ("bob", date(2025, 1, 21), 5, 5),
        ("bob", date(2025, 1, 22), 5, 0),
    ]


def expected_peer_surprisals(events, memberships):
    """Compute the mean peer surprisal in bits for each (actor, day) by brute force."""
    events_by_actor = defaultdict(list)
    groups = defaultdict(set)
    for _, workspace, event_time, actor, action in events:
        events_by_actor[actor].append(
            (event_time.date(), (workspace, event_time.hour, action))
        )
    for group, member in memberships:
        groups[group].add(member)

    def get_relative_frequency(actors, facet, value):
        values = [
            facets[facet]
            for actor in actors
            for _, facets in events_by_actor.get(actor, ())
        ]
        return [values.count(value) / len(values)] if values else []

    surprisals = defaultdict(list)
    for actor, actor_events in events_by_actor.items():
        cohorts = [
            set(events_by_actor),
            *(names - {actor} for names in groups.values() if actor in names),
        ]
        for day, facets in actor_events:
            probs = [
                fmean(
                    freq
                    for cohort in cohorts
                    for freq in get_relative_frequency(cohort, facet, value)
                )
                for facet, value in enumerate(facets)
            ]
            surprisals[actor, day].append(-sum(map(log2, probs)))
    return {key: fmean(values) for key, values in surprisals.items()}


@pytest.mark.parametrize("pooled_groups", [1, peers.POOLED_GROUPS])
def test_peer_surprisal_matches_brute_force(
    spark, monkeypatch, awkward_dir, pooled_groups
):
    monkeypatch.setattr(peers, "POOLED_GROUPS", pooled_groups)
    data = Dataset(spark, awkward_dir)
    columns = ["event_id", "workspace_id", "event_time", "actor_name", "action_name"]
    events = set(
        collect_sorted_rows(
            data["audit_log"].select(*columns).filter("actor_name IS NOT NULL")
        )
    )
    scored_rows = queries.score_unusual_access(spark, awkward_dir).collect()
    assert all(isfinite(row.score) for row in scored_rows)
    assert {
        (row.actor_name, row.activity_date): row.peer_surprise for row in scored_rows
    } == (
        pytest.approx(
            expected_peer_surprisals(events, collect_sorted_rows(data["group_members"]))
        )
    )


def make_audit_rows(requests):
    """Build synthetic audit log rows from (actor, time, workspace, action) tuples."""
    return [
        (
            event_id,
            workspace,
            event_time,
            event_time,
            actor,
            None,
            "sql",
            action,
            200,
            1,
            None,
        )
        for event_id, (actor, event_time, workspace, action) in enumerate(requests)
    ]


def test_daily_counts_are_shuffled_once_even_without_broadcasts(
    dataset, configure, monkeypatch
):
    configure(BROADCAST_BYTES, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.forceApply", True)
    actors = [f"user{n}" for n in range(20)]
    days = range(1, 31)
    kinds = range(4)
    data = dataset(
        audit_log=make_audit_rows(
            (actor, datetime(2025, 1, day, kind), kind, f"action{kind}")
            for actor, day, kind in product(actors, days, kinds)
        ),
        group_members=[(f"team{n % 4}", actor) for n, actor in enumerate(actors)],
        custom_mapping=[(str(kind), f"team{kind}") for kind in kinds],
    )
    materialized_dfs = []
    original_observed = materialize.observed

    def spy_observed(df, **metrics):
        materialized_dfs.append(df)
        return original_observed(df, **metrics)

    monkeypatch.setattr(materialize, "observed", spy_observed)
    scored_df = habits.score_days(data["audit_log"], data.policy())
    actor_days = len(actors) * len(days)
    daily_count_rows = actor_days * len(kinds) * len(habits.FACETS)
    assert (
        sum(count_shuffled_rows(df, "facet") for df in [*materialized_dfs, scored_df])
        < 1.5 * daily_count_rows
    )
    assert max(df.count() for df in materialized_dfs) == scored_df.count() == actor_days


def test_scores_match_manual_calculation(dataset):
    first = datetime(2025, 1, 1, 9)
    second = datetime(2025, 1, 2, 9)
    accesses = [(first, 1), (first, 1), (second, 2), (None, 1)]
    events = make_audit_rows(
        ("ann", event_time, workspace, "read") for event_time, workspace in accesses
    )
    data = dataset(audit_log=events + events[:1], custom_mapping=[("1", "ann")])
    # The event with a null timestamp has no activity date but still counts toward the baseline.
    normal_bits = [-log2((1 + 7.5) / 12), -log2((1 + 7.5) / 12), 0]
    outlier_bits = [-log2((0 + 2.5) / 13), -log2((2 + 7.5) / 13), 0]
    mean = (2 * sum(normal_bits) + sum(outlier_bits)) / 3
    normal_score = (sum(normal_bits) - (sum(outlier_bits) + 10 * mean) / 11) * 2**0.5
    outlier_score = sum(outlier_bits) - (2 * sum(normal_bits) + 10 * mean) / 12
    assert collect_sorted_rows(habits.score_days(data["audit_log"], data.policy())) == [
        pytest.approx(
            (
                "ann",
                first.date(),
                2,
                0,
                *normal_bits,
                -log2(3 / 4 * 3 / 4),
                normal_score,
            )
        ),
        pytest.approx(
            (
                "ann",
                second.date(),
                1,
                1,
                *outlier_bits,
                -log2(1 / 4 * 3 / 4),
                outlier_score,
            )
        ),
    ]


def test_scores_are_independent_of_partitioning(
    spark, configure, monkeypatch, awkward_dir
):
    def collect_scores():
        return collect_sorted_rows(queries.score_unusual_access(spark, awkward_dir))

    expected = [pytest.approx(row, abs=1e-9) for row in collect_scores()]
    monkeypatch.setattr(habits, "EVENTS_PER_SLICE", 3)
    monkeypatch.setattr(peers, "SMALL_POOL_HABITS", 0)
    assert collect_scores() == expected
    monkeypatch.setattr(peers, "SMALL_POOL_HABITS", 150)
    monkeypatch.setattr(peers, "POOLED_GROUPS", 2)
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 200)
    configure(BROADCAST_BYTES, 0)
    assert collect_scores() == expected
