"""Tests for access policy invariants that must hold for any mapping data."""

from collections import Counter
from dataclasses import replace

import pytest

from rowfence.access.policy import AccessPolicy
from rowfence.graphs.groups import flatten_groups, resolve_nested_grants
from rowfence.reports.review import row_exposure
from rowfence.sources.dataset import READER, UNKNOWN_READER, Dataset
from tests.compare import collect_sorted_rows


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


@pytest.fixture(params=["audit_log", "billing_usage"])
def source(request, data):
    df = data[request.param]
    return df.select(df.columns[0], "workspace_id")


def seen(policy, source, reader=READER):
    return Counter(collect_sorted_rows(policy.restrict(source, reader)))


def test_restrict_returns_subset_and_preserves_duplicates(data, source):
    source_counts = Counter(collect_sorted_rows(source))
    visible_counts = seen(data.policy(), source)
    assert Counter() < visible_counts < source_counts
    assert all(source_counts[row] == count for row, count in visible_counts.items())
    assert not seen(data.policy(), source, UNKNOWN_READER)


def test_duplicate_grants_and_memberships_do_not_affect_visible_rows(data, source):
    policy = data.policy()
    tables = (policy.account_mapping, policy.custom_mapping, policy.group_members)
    assert seen(AccessPolicy(*(df.union(df) for df in tables)), source) == seen(
        policy, source
    )


def test_adding_grants_never_hides_rows(data, source):
    policy = data.policy()
    account_only_policy = replace(policy, custom_mapping=policy.custom_mapping.limit(0))
    assert seen(account_only_policy, source) < seen(policy, source)


def test_row_exposure_equals_visible_row_count(data, source):
    exposure = dict(collect_sorted_rows(row_exposure(data.policy(), {"rows": source})))
    for reader in (READER, "ann", ""):
        assert exposure[reader] == seen(data.policy(), source, reader).total()


def test_flattened_groups_grant_same_access_as_nested_groups(data):
    policy = data.policy()
    nested_df = resolve_nested_grants(policy, READER)
    flattened_policy = replace(
        policy, group_members=flatten_groups(policy.group_members)
    )
    assert collect_sorted_rows(flattened_policy.visible(READER)) == collect_sorted_rows(
        nested_df.drop("depth")
    )
    assert collect_sorted_rows(policy.visible(READER)) == collect_sorted_rows(
        nested_df.filter("depth <= 1").drop("depth")
    )
