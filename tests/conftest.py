from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from rowfence.jobs.sandbox import Sandbox
from rowfence.operators import materialize
from rowfence.session import build_session
from rowfence.sources.dataset import Dataset
from tests.awkward import generate_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=0)
    )


@pytest.fixture
def sandbox(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Sandbox]:
    """Return a Sandbox factory that takes rows keyed by table name; omitted tables are empty."""
    return lambda **tables: Sandbox(
        spark, write_tables(tmp_path_factory.mktemp("tables"), tables)
    )


@pytest.fixture
def dataset(sandbox: Callable[..., Sandbox]) -> Callable[..., Dataset]:
    return lambda **tables: sandbox(**tables).data


@pytest.fixture
def frame(spark: SparkSession) -> Callable[[str, list], DataFrame]:
    """Return a factory that creates a DataFrame from a DDL schema string and rows."""
    return lambda schema, rows: spark.createDataFrame(rows, schema)


@pytest.fixture
def saved_rows(monkeypatch: pytest.MonkeyPatch) -> Callable[[], list[int]]:
    """Return a function listing the row counts of intermediate results materialized in the test."""
    observations = []
    original_observed = materialize.observed

    def observed_spy(df: DataFrame, **metrics: str):
        df, observation = original_observed(df, **metrics)
        observations.append(observation)
        return df, observation

    monkeypatch.setattr(materialize, "observed", observed_spy)
    return lambda: [observation.get["count"] for observation in observations]


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
