"""Removing documents whose texts are equal apart from white space.

A first pass builds a Bloom filter of the digests that may repeat. In the second pass only the rows
that it matches are shuffled and compared by their full SHA-256; all others go straight through.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    length,
    lit,
    lower,
    row_number,
    struct,
)

from rowfence.llm.bloom import (
    DEFAULT_FILTER_BYTES,
    build_duplicate_filter,
    build_duplicate_filter_udf,
)
from rowfence.llm.rows import text_bytes, unpack_row_struct, row_struct
from rowfence.llm.workers import ship_library
from rowfence.operators.joins import join_lookup
from rowfence.operators.materialize import written
from rowfence.operators.ranking import top_per_key

_WHITE_SPACE = b" \t\n\v\f\r"


def mark_exact_duplicates(
    documents: DataFrame, filter_bytes: int = DEFAULT_FILTER_BYTES
) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of `documents`.

    Texts are equal if they are identical without their ASCII white space; null counts as empty. Of
    equal texts the one with the most code points stays, then the smallest id, null last. Of
    repeated rows exactly one is `kept`. Other columns are ignored; an empty table gives no rows.
    """
    ship_library(documents.sparkSession)
    digests, figures = written(
        documents.select("doc_id", _digest_column(), _dedup_sort_key())
    )
    may_repeat = build_duplicate_filter_udf(digests, figures["count"], filter_bytes)(
        "digest"
    )
    singles = digests.filter(~may_repeat).selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept", "digest"
    )

    suspects = digests.filter(may_repeat)
    groups = suspects.groupBy("digest").agg(
        expr("min(precedence) AS best"), expr("count(1) AS group_size")
    )
    copy = row_number().over(
        Window.partitionBy("digest", "precedence").orderBy("doc_id")
    )
    is_kept = (col("precedence") == col("best")) & (copy == 1)
    judged = join_lookup(suspects, groups, "digest").select(
        "doc_id", "best.doc_id", "group_size", is_kept, "digest"
    )
    return (
        singles.union(judged)
        .withColumn("text_sha256", lower(F.hex("digest")))
        .drop("digest")
    )


def drop_exact_duplicates(
    documents: DataFrame, filter_bytes: int = DEFAULT_FILTER_BYTES
) -> DataFrame:
    """The rows, unchanged, that `exact_duplicates` keeps.

    Each task sends only its best copy of a text, so a large group of copies overloads no task.
    """
    ship_library(documents.sparkSession)
    digests, figures = written(documents.select(_digest_column()))
    may_repeat = build_duplicate_filter(digests, figures["count"], filter_bytes)

    def digest_if_suspect(texts: pa.Array) -> pa.Array:
        found = _compute_digests(texts)
        return pc.if_else(may_repeat(found), found, None)

    # No filter is pushed through a generator, so the text is hashed once and by one worker.
    digest = explode(
        array(arrow_udf(digest_if_suspect, "binary")(text_bytes("row.text")))
    )
    rows = documents.select(_dedup_sort_key(), row_struct()).withColumn(
        "digest", digest
    )
    best_copies = top_per_key(
        rows.filter("digest IS NOT NULL"), ["digest"], ["precedence"], 1
    )
    return unpack_row_struct(
        rows.filter("digest IS NULL").select("row").union(best_copies.select("row"))
    )


def _dedup_sort_key() -> Column:
    """Least for the copy to keep."""
    shortness = -coalesce(length("text"), lit(0))
    fields = shortness.alias("shortness"), isnull("doc_id").alias("has_no_id"), "doc_id"
    return struct(*fields).alias("precedence")


def _digest_column() -> Column:
    return arrow_udf(_compute_digests, "binary")(text_bytes()).alias("digest")


def _compute_digests(texts: pa.Array) -> pa.Array:
    """Deleting bytes here takes a fraction of the time of `regexp_replace` or `translate`."""
    squeezed = (text.as_py().translate(None, _WHITE_SPACE) for text in texts)
    return pa.array([sha256(text).digest() for text in squeezed], pa.binary())
