"""Deduplication, ranking and running totals that avoid shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by, spark_partition_id, struct, when

from rowfence.operators.materialize import checkpointed


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key, with nulls sorting lowest.

    This uses an aggregation, so it shuffles only one row per key and input partition.
    """
    columns = df.columns
    value_cols = [name for name in columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*columns)


def latest_per_key_keep_null_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Like `latest_per_key`, but keep all rows with a null in any key; `order_by` must be unique."""
    has_null_key = expr(" OR ".join(f"{key} IS NULL" for key in keys))
    tagged = df.withColumn("_apart", when(has_null_key, struct(*order_by)))
    return latest_per_key(tagged, [*keys, "_apart"], order_by).drop("_apart")


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows for each key, with a 1-based row number in `place`.

    Spark applies the limit within each input partition before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {limit}")


def running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **exprs: str
) -> DataFrame:
    """Add a cumulative sum, ordered by `order_by`, for each integer SQL expression in `exprs`.

    Summing the constant 1 gives the row number. Each range partition is summed in its own task,
    then offset by the totals of the preceding ranges. There is one range per shuffle partition.
    """
    ranges, _ = checkpointed(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    sums = [expr(f"sum({sql}) AS {name}") for name, sql in exprs.items()]
    totals = {
        row["_range"]: row for row in ranges.groupBy("_range").agg(*sums).collect()
    }
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def cumulative_sum(name: str) -> Column:
        preceding = [
            totals[i][name] if i in totals else 0 for i in range(max(totals, default=0))
        ]
        offsets = ", ".join(f"{offset}L" for offset in accumulate(preceding, initial=0))
        return expr(f"array({offsets})[_range]") + F.sum(expr(exprs[name])).over(window)

    return ranges.withColumns({name: cumulative_sum(name) for name in exprs}).drop(
        "_range"
    )
