"""Helpers for comparing a DataFrame with DuckDB results over the same input tables."""

from __future__ import annotations

import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from rowfence.sources.dataset import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            conn.execute(f"CREATE VIEW {table} AS FROM read_parquet('{path}')")
        return conn.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return _to_sorted_rows(run_sql(sql, data_dir))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples, sorted by their non-float values."""
    return _to_sorted_rows(df.toArrow())


def assert_rows_equal(df: DataFrame, expected: list[tuple]) -> None:
    assert collect_sorted_rows(df) == sorted(expected, key=_order)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the DuckDB result, with a tolerance for floats."""
    expected_table = run_sql(sql, data_dir)
    schema = from_arrow_schema(expected_table.schema, prefer_timestamp_ntz=True)
    assert df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schema
    ]
    actual_rows = collect_sorted_rows(df)
    expected_rows = _to_sorted_rows(expected_table)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_order)


def _order(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by `explain`."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute `df` and count the rows written by shuffles whose schema includes `column`."""

    def count_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_shuffle_records(node.plan())
        child_records = sum(
            count_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )
        if node.nodeName() == "Exchange" and column in node.schema().names():
            return child_records + node.metrics().apply("shuffleRecordsWritten").value()
        return child_records

    df.collect()
    return count_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())
