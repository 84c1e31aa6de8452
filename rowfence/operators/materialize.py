"""Materialize DataFrames to shared storage and collect metrics in the same pass.

Data in shared storage survives executor loss.
"""

from __future__ import annotations

from functools import partial
from itertools import cycle
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from rowfence.session import run_concurrently, new_scratch_dir, ensure_checkpoint_dir


def observed(rows: DataFrame, **metric_exprs: str) -> tuple[DataFrame, Observation]:
    """Attach an observation that reports `count` and the given aggregates on the next action."""
    observation = Observation()
    aggregates = [expr(f"{sql} AS {name}") for name, sql in metric_exprs.items()]
    return (
        rows.observe(observation, expr("count(1) AS count"), *aggregates),
        observation,
    )


def checkpointed(
    rows: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` and return it with its `count` and the given SQL aggregates.

    An empty result gets `limit(0)` so that the optimizer can prune branches that depend on it.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows, observation = observed(rows, **metric_exprs)
    checkpoint = rows.checkpoint()
    metrics = observation.get
    return (checkpoint if metrics["count"] else checkpoint.limit(0)), metrics


def checkpoint_all(*tables: DataFrame) -> list[DataFrame]:
    """Checkpoint several independent DataFrames concurrently."""
    results = run_concurrently(
        tables[0].sparkSession, *(partial(checkpointed, df) for df in tables)
    )
    return [df for df, _ in results]


def written(rows: DataFrame, **metric_exprs: str) -> tuple[DataFrame, dict[str, Any]]:
    """Like `checkpointed`, but write Parquet so the optimizer has accurate size statistics."""
    return LoopState(rows.sparkSession).advance(rows, **metric_exprs)


class LoopState:
    """The state table of an iterative algorithm, written to two alternating directories.

    Checkpoints are unsuitable here: each inherits its plan's size estimate, which every further
    self-join squares, until planning takes longer than execution.
    """

    def __init__(self, spark: SparkSession):
        self._folders = cycle([new_scratch_dir(spark, "step") for _ in range(2)])

    def advance(
        self, rows: DataFrame, **metric_exprs: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Write the next version over the one from two calls ago and return it with its metrics."""
        path = next(self._folders)
        rows, observation = observed(rows, **metric_exprs)
        rows.write.parquet(path, mode="overwrite")
        return rows.sparkSession.read.schema(rows.schema).parquet(path), observation.get


class AppendOnlyTable:
    """A table that each iteration appends to without rewriting existing rows."""

    def __init__(self, spark: SparkSession):
        self._folder = new_scratch_dir(spark, "found")

    def add(
        self, rows: DataFrame, **metric_exprs: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Append `rows` and return the full table, with metrics for the appended rows."""
        rows, observation = observed(rows, **metric_exprs)
        rows.write.parquet(self._folder, mode="append")
        return (
            rows.sparkSession.read.schema(rows.schema).parquet(self._folder),
            observation.get,
        )
