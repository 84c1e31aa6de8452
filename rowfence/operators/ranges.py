"""Explode potentially large integer ranges into rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rowfence.session import shuffle_partitions

BLOCK_SIZE = 4096


def explode_range(
    df: DataFrame, start: str, end: str, output_col: str, max_size: int
) -> DataFrame:
    """Repeat each row for every integer from `start` to `end` inclusive, stored in `output_col`.

    Both bounds are SQL expressions. If `max_size`, the length of the longest range, exceeds
    `BLOCK_SIZE`, ranges are split into blocks and repartitioned so that no single array or task
    has to hold an entire range.
    """
    if max_size <= BLOCK_SIZE:
        return df.selectExpr("*", f"explode(sequence({start}, {end})) AS {output_col}")
    blocks = df.selectExpr(
        "*", f"explode(sequence({start}, {end}, {BLOCK_SIZE})) AS _start"
    )
    repartitioned = blocks.repartition(shuffle_partitions(df.sparkSession))
    block_end = f"least({end}, _start + {BLOCK_SIZE - 1})"
    return explode_range(
        repartitioned, "_start", block_end, output_col, BLOCK_SIZE
    ).drop("_start")
