"""Stratified shuffling of a corpus into shards that each preserve its source distribution.

The rows of each source are ranked in a seeded random order. Row r of n gets the fractional rank
(r + phase) / n, so every source is spread evenly from 0 to 1. Sorting by fractional rank interleaves
the sources, and the result is split into equal-sized shards. Each source has its own phase offset;
otherwise all small sources would cluster in the middle of the sort order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    row_number,
    when,
    xxhash64,
)

from rowfence.llm.rows import rank_by_hash, unpack_row_struct, row_struct
from rowfence.operators.materialize import written
from rowfence.operators.ranking import running_totals

_NUM_PHASES = 1 << 40


def interleave_sources(
    documents: DataFrame, num_shards: int, source_col: str = "source", seed: int = 0
) -> DataFrame:
    """Assign each row a zero-based `shard` and a contiguous, zero-based `slot` within that shard.

    Shard sizes differ by at most one row, and each shard preserves the source proportions up to
    rounding. The result depends on ids, sources and seed, not on partitioning. The order is computed
    from hashes alone; the other columns are shuffled once.

    Null is treated as its own source, and rows with a null id are hashed by their text. Duplicate
    rows each get a slot, empty input produces no rows, and input columns named `shard` or `slot`
    are replaced.
    """
    if num_shards < 1:
        raise ValueError(f"There must be at least one shard, not {num_shards}.")
    stratum = xxhash64(lit(seed), isnull(source_col), source_col).alias("stratum")
    has_id = isnotnull("doc_id")
    id_hash = xxhash64(stratum, "doc_id")
    text_hash = xxhash64(stratum, "text")
    # Scan rows with null ids separately, so the text is read only from files that contain them.
    id_hashes = documents.filter(has_id).select(stratum, id_hash.alias("draw"))
    hashes, metrics = written(
        id_hashes.union(documents.filter(~has_id).select(stratum, text_hash))
    )

    keyed = documents.select(
        when(has_id, id_hash).otherwise(text_hash).alias("draw"), row_struct()
    )
    positioned = _pair_rows_with_positions(keyed, _assign_positions(hashes)).selectExpr(
        "row", "place - 1 AS position"
    )
    total_rows = max(metrics["count"], 1)
    sharded = positioned.withColumn(
        "shard", expr(f"INT(position * {num_shards} DIV {total_rows}L)")
    )
    shard_start = expr(f"(shard * {total_rows}L + {num_shards - 1}) DIV {num_shards}")
    return unpack_row_struct(
        sharded.withColumn("slot", col("position") - shard_start), "shard", "slot"
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of `interleave_sources` to a new directory, partitioned by `shard`.

    A shard may be written by many tasks; reading its files in name order yields rows in slot order.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def _assign_positions(hashes: DataFrame) -> DataFrame:
    """Add `place`, the one-based position in the interleaved order."""
    fraction_sql = f"(rank + pmod(stratum, {_NUM_PHASES}) / {_NUM_PHASES}) / group_rows AS fraction"
    ranked, _ = written(
        rank_by_hash(hashes, "stratum").selectExpr("draw", fraction_sql)
    )
    return running_totals(ranked, ["fraction", "draw"], place="1")


def _pair_rows_with_positions(rows: DataFrame, positions: DataFrame) -> DataFrame:
    """Match the n-th `row` with the n-th `place` for each `draw` hash.

    A join would either produce a Cartesian product for duplicate hashes or require a second shuffle.
    """
    combined = rows.withColumn("order", xxhash64("row.text")).unionByName(
        positions.selectExpr("draw", "place", "place AS order"),
        allowMissingColumns=True,
    )
    row_num = row_number().over(
        Window.partitionBy("draw", isnull("place")).orderBy("order")
    )
    numbered = combined.repartition("draw").withColumn("copy", row_num)
    position = F.max("place").over(Window.partitionBy("draw", "copy"))
    return numbered.withColumn("place", position).filter("row IS NOT NULL")
