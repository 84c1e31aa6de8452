"""Shared DataFrame helpers for text columns, pass-through columns, filtering and ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from rowfence.functions.sqltext import quote_name
from rowfence.operators.joins import Lookup
from rowfence.session import shuffle_partitions


def text_bytes(text_col: Column | str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    column = col(text_col) if isinstance(text_col, str) else text_col
    return coalesce(column.cast("binary"), lit(b""))


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def unpack_row_struct(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the fields of `row` followed by `extra_cols`, which replace fields of the same name."""
    replaced = {name.lower() for name in extra_cols}
    fields = [
        name for name in df.schema["row"].dataType.names if name.lower() not in replaced
    ]
    return df.select(
        *(col(quote_name("row", name)).alias(name) for name in fields), *extra_cols
    )


def row_key() -> Column:
    """Build a composite `row_key` that distinguishes documents even with null or duplicate ids."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("row_key")


def filter_kept_documents(documents: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter `documents` using `keep_flags`, which has `row_key` and `kept` for each input row.

    Only keys with dropped rows are joined, so the texts are not shuffled as long as those keys fit
    in a broadcast. For duplicate keys, the number of rows retained equals the number flagged `kept`.
    """
    counts = keep_flags.groupBy("row_key").agg(
        expr("count_if(kept) AS stay"), expr("count(1) AS n")
    )
    affected_keys = Lookup.of(
        counts.filter("stay < n").drop("n"), partly="count_if(stay > 0)"
    )
    keyed = documents.select(row_key(), row_struct())
    retained = affected_keys.join(keyed, "row_key", "anti")
    if affected_keys.figures["partly"]:
        row_num = row_number().over(Window.partitionBy("row_key").orderBy("stay"))
        duplicates = (
            affected_keys.join(keyed, "row_key")
            .filter("stay > 0")
            .withColumn("copy", row_num)
        )
        retained = retained.union(
            duplicates.filter("copy <= stay").select("row_key", "row")
        )
    return unpack_row_struct(retained)


def rank_by_hash(df: DataFrame, group_col: str) -> DataFrame:
    """Add a zero-based `rank` per group, ordered by the hash `draw`, and the size `group_rows`.

    To handle skew, each slice of the hash range is ranked separately and offset by the row count of
    the preceding slices, which spreads a large group over all tasks. `group_col` must have no nulls.
    """
    slice_bits = shuffle_partitions(df.sparkSession).bit_length()
    sliced = df.withColumn("slice", shiftright("draw", 64 - slice_bits))
    group_window = Window.partitionBy(group_col)
    slice_counts = sliced.groupBy(group_col, "slice").count()
    slice_offsets = slice_counts.select(
        group_col,
        "slice",
        (F.sum("count").over(group_window.orderBy("slice")) - col("count")).alias(
            "earlier"
        ),
        F.sum("count").over(group_window).alias("group_rows"),
    )
    rank_in_slice = row_number().over(
        Window.partitionBy(group_col, "slice").orderBy("draw")
    )
    ranked = sliced.join(slice_offsets, [group_col, "slice"]).withColumn(
        "rank", col("earlier") + rank_in_slice - 1
    )
    return ranked.drop("slice", "earlier")
