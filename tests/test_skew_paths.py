"""Skew and large-lookup code paths return the same results as the default paths."""

from datetime import datetime

import pytest

from rowfence.access import probe, reach
from rowfence.reports import expected_sql, queries
from rowfence.reports.costs import PriceList
from rowfence.session import BROADCAST_BYTES
from rowfence.sources.dataset import Dataset
from tests.compare import assert_matches_sql, assert_rows_equal


def assert_matches_expected_sql(spark, report_name, data_dir):
    result = getattr(queries, report_name)(spark, data_dir)
    assert_matches_sql(result, getattr(expected_sql, report_name.upper()), data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "workspace_access_review",
        "reader_row_exposure",
        "group_removal_impact",
        "reader_access_classes",
    ],
)
def test_reports_match_sql_with_high_fanout_groups(
    spark, monkeypatch, awkward_dir, name
):
    monkeypatch.setattr(reach, "BROAD_FACTOR", 2)
    assert_matches_expected_sql(spark, name, awkward_dir)


def test_edge_case_data_has_overlapping_shared_and_personal_access(
    spark, monkeypatch, awkward_dir
):
    monkeypatch.setattr(reach, "BROAD_FACTOR", 2)
    matrix = reach.CompactAccessMatrix.of(Dataset(spark, awkward_dir).policy())
    assert 0 < matrix.only_personal().count() < matrix.personal.count()


def test_high_fanout_group_does_not_cause_row_explosion(dataset):
    data = dataset(
        custom_mapping=[(str(n), "everyone") for n in range(2000)],
        group_members=[("everyone", f"user{n}") for n in range(2000)],
    )
    matrix = reach.CompactAccessMatrix.of(data.policy())
    components = (matrix.cohorts, matrix.shared, matrix.personal)
    assert [df.count() for df in components] == [2000, 2000, 0]


@pytest.mark.parametrize(
    "name",
    [
        "unentitled_activity",
        "dormant_grants",
        "redundant_custom_grants",
        "refresh_access_impact",
    ],
)
def test_reports_match_sql_with_members_in_many_groups(
    spark, monkeypatch, awkward_dir, name
):
    monkeypatch.setattr(probe, "MANY_GROUPS", 2)
    assert_matches_expected_sql(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name", ["lint_custom_mapping", "group_cost_chargeback", "hidden_lineage_consumers"]
)
def test_reports_match_sql_when_lookups_exceed_broadcast_limit(
    spark, configure, awkward_dir, name
):
    configure(BROADCAST_BYTES, 0)
    assert_matches_expected_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_skewed_sku_is_priced_once_per_record_across_partitions(
    spark, frame, configure, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    configure("spark.sql.adaptive.enabled", False)
    # Covers a gap, a period truncated by the next, an end before its start, and an open-ended one.
    periods = [(2, 3, 10), (4, 9, 20), (6, 1, 30), (7, None, 40)]
    prices_df = frame(
        "sku_name string, price_start_time timestamp_ntz, price_end_time timestamp_ntz,"
        " unit_price int",
        [
            ("cpu", datetime(2025, 1, s), e and datetime(2025, 1, e), p)
            for s, e, p in periods
        ],
    )
    usage_df = spark.range(901, numPartitions=8).selectExpr(
        "id",
        "IF(id < 900, 'cpu', 'unlisted') AS sku_name",
        "try_make_timestamp_ntz(2025, 1, INT(id % 9), 0, 0, 0) AS usage_start_time",
    )
    result = PriceList(prices_df).priced(usage_df)
    by_day = [None, None, 10, None, 20, 20, None, 40, 40]
    assert_rows_equal(
        result.select("id", "unit_price"), [(n, by_day[n % 9]) for n in range(901)]
    )
    assert result.selectExpr("spark_partition_id()").distinct().count() > 2
