"""Aggregates for comparing sets stored as one row per element."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def set_fingerprint(element_expr: str) -> Column:
    """Aggregate distinct values into an order-independent set fingerprint.

    The fingerprint is the set size plus two independent 64-bit hashes, so the set is never
    collected. To fingerprint a union of disjoint sets, add the sizes and XOR the hashes.
    """
    return expr(f"""struct(count(1) AS size,
                   bit_xor(xxhash64(1, {element_expr})) AS first_hash,
                   bit_xor(xxhash64(2, {element_expr})) AS second_hash)""")
