"""Repartitioning with a partition count that scales with data volume."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from rowfence.operators.joins import Lookup
from rowfence.session import shuffle_partitions

# Approximate number of narrow rows that a task can group and sort without spilling.
ROWS_PER_TASK = 1_000_000

# Enough slices per task that one more or fewer causes little skew.
SLICES_PER_TASK = 8


def repartition_by_keys(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """Repartition by `keys`, choosing the number of partitions from the estimated row `count`.

    Later aggregations and windows over these keys, or a superset, need no further shuffle.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(ceil(count / ROWS_PER_TASK), parallelism), *keys)


def repartition_with_salt(
    rows: DataFrame, keys: Sequence[str], dealt_by: str
) -> DataFrame:
    """Add the salt column `slice` and repartition by `keys` and that salt.

    Most keys have one slice. Hot keys are salted by hashing the `dealt_by` column, so duplicate
    rows stay in the same partition. An aggregation over `keys` then shuffles at most one row per
    slice, and none if there are no hot keys. Detecting skew takes one pass over the keys to count
    rows per hash bucket.
    """
    num_partitions = shuffle_partitions(rows.sparkSession)
    num_slices = SLICES_PER_TASK * num_partitions
    # An average bucket holds a quarter of a slice, so only a hot key makes it exceed a full slice.
    bucketed = rows.withColumn("_bucket", pmod(xxhash64(*keys), lit(4 * num_slices)))
    counts = bucketed.groupBy("_bucket").agg(expr("count(1) AS _rows"))
    sizes = Lookup.of(
        counts, total="coalesce(sum(_rows), 0)", largest="coalesce(max(_rows), 0)"
    )
    rows_per_slice = ceil(sizes.figures["total"] / num_slices)
    num_tasks = max(ceil(sizes.figures["total"] / ROWS_PER_TASK), num_partitions)
    if sizes.figures["largest"] <= rows_per_slice:
        return rows.repartition(num_tasks, *keys).withColumn("slice", lit(0))

    salt = pmod(xxhash64(dealt_by), F.ceil(col("_rows") / rows_per_slice))
    salted = sizes.join(bucketed, "_bucket", "left").select(
        *rows.columns, salt.alias("slice")
    )
    return salted.repartition(num_tasks, *keys, "slice")
