"""Spark session setup, configuration helpers, and the shared scratch directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
BROADCAST_BYTES = "spark.rowfence.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Above this many shuffle partitions, Spark averages block sizes unless the skew factor is set.
_MAX_ACCURATELY_SIZED_PARTITIONS = 2000
_SKEWED_BLOCK_FACTOR = "spark.shuffle.accurateBlockSkewedFactor"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    _SKEWED_BLOCK_FACTOR: "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A cached table location would serve stale grants after another session replaces them.
    "spark.sql.filesourceTableRelationCacheSize": "0",
    # Iterative and streaming jobs reuse more distinct plans than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # These two debugging features add overhead to every plan and every column expression.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended defaults, overridden by `settings`."""
    builder = SparkSession.builder.appName("rowfence")
    if master:
        builder = builder.master(master)
    return builder.config(map=SESSION_DEFAULTS | (settings or {})).getOrCreate()


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes, or 0 if auto-broadcast is disabled."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return 0
    return int(spark.conf.get(BROADCAST_BYTES, str(DEFAULT_BROADCAST_BYTES)))


def fits_auto_broadcast(*dfs: DataFrame) -> bool:
    """Return whether the total estimated size of `dfs` is under half the broadcast limit."""
    plans = [df._jdf.queryExecution().optimizedPlan() for df in dfs]
    threshold = dfs[0].sparkSession._jconf.autoBroadcastJoinThreshold()
    limit = min(threshold, broadcast_limit(dfs[0].sparkSession))
    return 2 * sum(plan.stats().sizeInBytes() for plan in plans) < limit


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_aqe_skew_join_enabled(spark: SparkSession) -> bool:
    """Return whether adaptive query execution can detect and split skewed join partitions."""
    conf_keys = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    has_accurate_sizes = (
        shuffle_partitions(spark) <= _MAX_ACCURATELY_SIZED_PARTITIONS
        or float(spark.conf.get(_SKEWED_BLOCK_FACTOR, "-1")) > 0
    )
    return has_accurate_sizes and all(
        spark.conf.get(key).lower() == "true" for key in conf_keys
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, configuring it for `DataFrame.checkpoint` if needed.

    On a cluster, set it with `spark.checkpoint.dir`. Only local sessions fall back to a temporary
    directory.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or current_dir
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="rowfence-")
    if current_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/rowfence/{prefix}-{uuid.uuid4().hex}"


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Every action runs to completion even if another fails; the first failure is then raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
