"""Tests for access period boundaries and the shuffle volume needed to compute them."""

from datetime import datetime

import pytest

from rowfence.reports.queries import reader_access_periods
from rowfence.session import BROADCAST_BYTES, DEFAULT_BROADCAST_BYTES
from tests.compare import assert_rows_equal, count_shuffled_rows


def day(day_of_month):
    return day_of_month and datetime(2025, 1, day_of_month)


def poll(day_of_month, *user_names):
    assignments = [
        {"permissions": None, "principal": {"user_name": name}} for name in user_names
    ]
    return (day_of_month, day(day_of_month), 7, None, None, assignments)


def test_each_member_period_is_shuffled_as_one_row(spark, configure, dataset):
    configure("spark.sql.autoBroadcastJoinThreshold", 1)
    data = dataset(
        assignment_responses=[poll(1, "team"), poll(2, "team"), poll(3)],
        group_members=[("team", f"user{n}") for n in range(100)],
    )
    assert (
        count_shuffled_rows(reader_access_periods(spark, data.folder), "at") == 1 + 100
    )


def test_membership_join_skips_direct_grants_and_shuffles_members_once(
    spark, configure, dataset
):
    configure("spark.sql.autoBroadcastJoinThreshold", 1)
    data = dataset(
        custom_mapping=[("7", "team"), *(("8", f"user{n}") for n in range(50))],
        group_members=[("team", f"user{n}") for n in range(100)],
    )
    periods_df = reader_access_periods(spark, data.folder)
    assert count_shuffled_rows(periods_df, "group_name") == 1 + 100
    assert periods_df.count() == 150


@pytest.mark.parametrize("limit", [DEFAULT_BROADCAST_BYTES, 0])
def test_periods_split_only_at_gaps_despite_nulls_and_duplicates(
    spark, configure, dataset, limit
):
    configure(BROADCAST_BYTES, limit)
    edits = [
        (1, 3, "add", "7", "ann"),
        (1, 3, "add", "7", "ann"),
        (2, 5, "remove", "7", "ann"),
        (3, 5, "add", "007", "ann"),
        (4, 6, "remove", "007", "ann"),
        (5, 7, "add", "7", "ann"),
        (6, 7, "remove", "7", "ann"),
        (7, 8, "add", "7", "ann"),
        (8, None, "remove", "8", "bob"),
        (9, 4, "remove", "8", "bob"),
        (10, None, "add", "9", "bob"),
        (11, 2, None, "9", "bob"),
        (12, 2, "add", None, "bob"),
        (13, 2, "add", "9", None),
    ]
    data = dataset(
        assignment_responses=[
            poll(1, "team", "team", None),
            poll(2, "team", "ann"),
            poll(3),
            poll(None, "eve"),
        ],
        custom_mapping=[("8", "bob"), ("8", "bob"), ("7.0", "bob"), (None, None)],
        mapping_edits=[
            (edit_id, day(edit_day), *rest) for edit_id, edit_day, *rest in edits
        ],
        group_members=[("team", "ann"), ("team", "ann"), ("team", None), (None, "eve")],
    )
    expected = [("ann", 7, 1, 6), ("ann", 7, 8, None), (None, 7, 1, 3)]
    expected += [("bob", 8, None, 4), ("bob", 9, None, None)]
    assert_rows_equal(
        reader_access_periods(spark, data.folder),
        [
            (name, workspace, day(start), day(end))
            for name, workspace, start, end in expected
        ],
    )


def test_empty_tables_have_no_periods(spark, dataset):
    assert_rows_equal(reader_access_periods(spark, dataset().folder), [])
