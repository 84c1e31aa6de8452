"""Joins that handle unknown input sizes and heavily skewed keys.

This is the only module that issues broadcast hints, and it checks the size of the data first.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, expr, isnull, lit, struct
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

from rowfence.functions.sqltext import quote_name
from rowfence.operators.materialize import checkpointed
from rowfence.session import (
    broadcast_limit,
    run_concurrently,
    shuffle_partitions,
    is_aqe_skew_join_enabled,
)

PAIRS_PER_SLICE = 1_000_000

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 12
_JOIN_KINDS = ("inner", "left", "semi", "anti")
_join_counter = count()


def total_bytes_sql(schema: StructType) -> str:
    """Build a SQL aggregate that estimates the hash table size, in bytes, of rows with `schema`."""
    size_exprs = [str(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(schema))]
    for field in schema:
        column = quote_name(field.name)
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length({column}), 0)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(
                f"4L * coalesce(octet_length(CAST({column} AS STRING)), 0)"
            )
    return f"coalesce(sum({' + '.join(size_exprs)}), 0)"


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table and its metrics, reusable across joins."""

    rows: DataFrame
    figures: dict[str, Any]

    @classmethod
    def of(cls, rows: DataFrame, **metric_exprs: str) -> Lookup:
        """Checkpoint `rows`, storing its count, size and any extra SQL aggregates in `figures`."""
        return cls(
            *checkpointed(rows, bytes=total_bytes_sql(rows.schema), **metric_exprs)
        )

    @property
    def count(self) -> int:
        return self.figures["count"]

    @property
    def fits_broadcast(self) -> bool:
        return self.figures["bytes"] <= broadcast_limit(self.rows.sparkSession)

    def join(
        self, facts: DataFrame, on: str | Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join `facts` to this lookup with an inner, left, semi or anti join.

        A lookup within the broadcast limit is broadcast to avoid shuffling `facts`. Larger ones
        use `join_skewed`.
        """
        if how not in _JOIN_KINDS:
            raise ValueError(
                f"A lookup join must be one of {_JOIN_KINDS}, not {how!r}."
            )
        keys = [on] if isinstance(on, str) else list(on)
        if self.fits_broadcast:
            return facts.join(broadcast(self.rows), keys, how)
        return join_skewed(facts, self.rows, keys, how)


def build_lookups(*tables: DataFrame) -> list[Lookup]:
    """Build a `Lookup` for each of several independent DataFrames concurrently."""
    return run_concurrently(
        tables[0].sparkSession, *(partial(Lookup.of, df) for df in tables)
    )


def join_lookup(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `facts` to a single-use lookup table. See `Lookup.join`."""
    return Lookup.of(lookup).join(facts, on, how)


def join_skewed(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that distributes the hot keys of `facts` across tasks.

    Use AQE skew handling if it is enabled, since it adds no cost. Otherwise, salt the hot keys.
    """
    join_fn = (
        _splittable_join
        if is_aqe_skew_join_enabled(facts.sparkSession)
        else _salted_join
    )
    return join_fn(facts, lookup, keys, how)


def join_many_to_many(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join two deduplicated DataFrames, balancing the output across tasks.

    A key with a moderate row count on each side can still dominate the output, which input size
    statistics do not reveal. For such keys, the larger side is salted and the smaller side is
    replicated for each salt value.
    """
    tagged_keys = left.selectExpr(key, "true AS is_left").union(
        right.selectExpr(key, "false")
    )
    left_count_sql = "count_if(is_left)"
    right_count_sql = "count_if(NOT is_left)"
    tasks_sql = f"ceil({left_count_sql} / {PAIRS_PER_SLICE} * {right_count_sql})"
    salt_counts = tagged_keys.groupBy(key).agg(
        expr(
            f"INT(least({tasks_sql}, {4 * shuffle_partitions(left.sparkSession)})) AS _slices"
        ),
        expr(f"{left_count_sql} >= {right_count_sql} AS _left_is_longer"),
    )
    hot_keys = Lookup.of(salt_counts.filter("_slices > 1"))
    if hot_keys.count == 0:
        return left.join(right, key)

    def add_salt(rows: DataFrame, is_larger_sql: str) -> DataFrame:
        salt_sql = f"pmod(hash({', '.join(map(quote_name, rows.columns))}), _slices)"
        salts = f"IF({is_larger_sql}, array({salt_sql}), sequence(0, coalesce(_slices, 1) - 1))"
        return hot_keys.join(rows, key, "left").selectExpr(
            *rows.columns, f"explode({salts}) AS _salt"
        )

    left = add_salt(left, "_left_is_longer")
    right = add_salt(right, "NOT _left_is_longer")
    repartitioned = left.repartition(
        shuffle_partitions(left.sparkSession), key, "_salt"
    )
    return repartitioned.join(right.hint("merge"), [key, "_salt"]).drop("_salt")


def find_hot_keys(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `_key` and `_slices` for each key with more rows than the average shuffle partition.

    There are therefore fewer hot keys than shuffle partitions. Null is treated as a key.
    """
    counts = facts.groupBy(*keys).agg(expr("count(1) AS _rows"))
    num_partitions = shuffle_partitions(facts.sparkSession)
    rows_per_partition = counts.selectExpr(
        f"greatest(sum(_rows) / {num_partitions}, 1)"
    ).scalar()
    num_slices = ceil(col("_rows") / rows_per_partition).cast("int").alias("_slices")
    return counts.select(struct(*keys).alias("_key"), num_slices).filter("_slices > 1")


def _splittable_join(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join with an extra key unique to this join, which forces dedicated shuffles.

    AQE does not split a skewed partition if an upstream or downstream aggregation or join relies
    on the same partitioning.
    """
    tag = F.hash(lit(next(_join_counter)), *(isnull(key) for key in keys))
    facts = facts.withColumn("_tag", tag)
    lookup = lookup.withColumn("_tag", tag)
    return facts.join(lookup, [*keys, "_tag"], how).drop("_tag")


def _salted_join(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Find the hot keys of `facts` in one pass, then join with only those keys salted.

    The hot keys are broadcast regardless of the limit, since `find_hot_keys` bounds their number.
    """
    hot_keys, metrics = checkpointed(find_hot_keys(facts, keys))
    if metrics["count"] == 0:
        return facts.join(lookup, keys, how)

    def add_salt(rows: DataFrame, salt_sql: str) -> DataFrame:
        joined = rows.join(broadcast(hot_keys), struct(*keys) == col("_key"), "left")
        return joined.selectExpr("*", f"{salt_sql} AS _salt").drop("_key", "_slices")

    # Salt by input partition ID: it is stable across task retries and also splits duplicate rows.
    salted_facts = add_salt(facts, "spark_partition_id() % coalesce(_slices, 1)")
    replicated_lookup = add_salt(
        lookup, "explode(sequence(0, coalesce(_slices, 1) - 1))"
    )
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")
