"""Emulate SQL MERGE with UPDATE ALL and INSERT ALL for formats that do not support it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from rowfence.operators.joins import Lookup
from rowfence.operators.materialize import checkpointed
from rowfence.operators.ranges import explode_range


class AmbiguousUpsert(ValueError):
    """Raised when multiple source rows would update the same target row."""


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the result of upserting `source` into `target` on `keys`. No rows are deleted.

    A source row replaces every target row with the same key, preserving the number of duplicates.
    All unmatched source rows are inserted, and a key containing a null never matches. Only keys
    and counts are compared, so full rows are not shuffled as long as those can be broadcast.
    """
    source, _ = checkpointed(source)
    target_keys = target.select(*keys, lit(True).alias("_is_stored"))
    key_counts = (
        target_keys.union(source.select(*keys, lit(False)))
        .dropna()
        .groupBy(*keys)
        .agg(
            expr("count_if(_is_stored) AS _stored"),
            expr("count_if(NOT _is_stored) AS _offered"),
        )
    )
    matched_keys = Lookup.of(
        key_counts.filter("_stored > 0 AND _offered > 0"),
        ambiguous="count_if(_offered > 1)",
        most_copies="coalesce(max(_stored), 1)",
    )
    if matched_keys.figures["ambiguous"]:
        duplicate_key = (
            matched_keys.rows.filter("_offered > 1").select(*keys).first().asDict()
        )
        raise AmbiguousUpsert(
            f"Several source rows match the stored key {duplicate_key}."
        )

    with_counts = matched_keys.join(source, keys, "left")
    upserted = explode_range(
        with_counts,
        "1",
        "coalesce(_stored, 1)",
        "_copy",
        matched_keys.figures["most_copies"],
    )
    unchanged = matched_keys.join(target, keys, "anti")
    return unchanged.select(*target.columns).union(upserted.select(*target.columns))
