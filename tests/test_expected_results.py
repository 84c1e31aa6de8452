"""Compare every query that has a single exact result against its reference SQL."""

from importlib import import_module

import pytest

from rowfence.cli import QUERY_PACKAGES, discover_queries
from tests.compare import assert_matches_sql, get_physical_plan

EXPECTED_SQL_CASES = [
    pytest.param(query, sql, id=name)
    for package in QUERY_PACKAGES
    for name, query in discover_queries(package).items()
    if (
        sql := getattr(
            import_module(f"rowfence.{package}.expected_sql"), name.upper(), None
        )
    )
]


@pytest.mark.parametrize(("query", "sql"), EXPECTED_SQL_CASES)
def test_query_matches_sql_on_sample_tables(spark, sample_dir, query, sql):
    result = query(spark, sample_dir)
    assert_matches_sql(result, sql, sample_dir)
    assert "CartesianProduct" not in get_physical_plan(result)
    assert "NestedLoopJoin" not in get_physical_plan(result)


@pytest.mark.parametrize(("query", "sql"), EXPECTED_SQL_CASES)
def test_query_matches_sql_on_edge_case_tables_in_dst_time_zone(
    spark, configure, awkward_dir, query, sql
):
    configure("spark.sql.session.timeZone", "America/Los_Angeles")
    assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)
