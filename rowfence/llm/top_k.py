"""Exact top-k maximum inner product search (MIPS).

Vectors are partitioned into blocks by descending L2 norm, and queries by hash. Each query first
searches the block with the largest norms. Its k-th score there is a lower bound, used to prune
blocks whose norms are too small to reach it. `norm_buckets` searches each pair of blocks.
"""

from __future__ import annotations

from functools import partial
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, desc, expr

from rowfence.llm.norm_buckets import LOWEST, TOLERANCE, Vectors, find_top_k_products
from rowfence.llm.workers import ship_library
from rowfence.operators.materialize import written
from rowfence.operators.ranking import running_totals, top_per_key
from rowfence.session import shuffle_partitions

_L2_NORM_SQL = (
    "sqrt(aggregate(vector, 0D, (total, x) -> total + DOUBLE(x) * x)) AS length"
)
_MIN_BLOCK_SIZE = 256
_MATCH_COLUMNS = ("query_id", "vec_id", "score")


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return (vec_id, vector), quantizing each component x of `embedding` to floor(scale * x).

    Embeddings that are null or contain a null, NaN or infinity are dropped.
    """
    is_finite = (
        "forall(embedding, x -> coalesce(abs(DOUBLE(x)) < DOUBLE('Infinity'), false))"
    )
    vector_expr = f"transform(embedding, x -> floor({scale} * DOUBLE(x))) AS vector"
    return embeddings.filter(is_finite).selectExpr("vec_id", vector_expr)


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int, block_values: int = 1 << 21
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's top k, breaking ties by smaller id.

    Both inputs have `vec_id` and an integer `vector`. A query never matches its own id.
    Each task holds one query block and one vector block, each of about `block_values` components.

    Rows with a null id, vector or component are dropped. Vectors with fewer dimensions are
    zero-padded, and scores are clamped to the 64-bit range. Duplicate rows in `vectors` can occupy
    several ranks, while queries are deduplicated by id, keeping the minimum vector. Other columns
    are ignored; empty input returns no rows.
    """
    if k < 1:
        raise ValueError(f"At least one match must be asked for, not {k}.")
    spark = vectors.sparkSession
    ship_library(spark)
    deduped_queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(expr("min(vector) AS vector"))
    )
    (queries, query_stats), (vectors, vector_stats) = map(
        _materialize_with_norms, (deduped_queries, _filter_valid_vectors(vectors))
    )
    dimensions = max(query_stats["dimensions"], vector_stats["dimensions"])

    def compute_block_count(rows: int) -> int:
        blocks_for_parallelism = min(
            isqrt(4 * shuffle_partitions(spark)), rows // _MIN_BLOCK_SIZE
        )
        return max(ceil(rows * dimensions / block_values), blocks_for_parallelism, 1)

    rows_per_block = max(
        ceil(vector_stats["count"] / compute_block_count(vector_stats["count"])), k + 1
    )
    ranked_vectors = running_totals(vectors, [desc("length"), "vec_id"], place="1")
    blocks, _ = written(
        ranked_vectors.withColumn("block", expr(f"(place - 1) DIV {rows_per_block}"))
    )
    search = partial(_search, k, dimensions, compute_block_count(query_stats["count"]))

    unbounded_queries = queries.selectExpr("*", "0L AS block", f"{LOWEST}L AS floor")
    initial_matches, _ = written(search(unbounded_queries, blocks.filter("block = 0")))
    lower_bounds = initial_matches.groupBy(expr("query_id AS vec_id")).agg(
        expr(f"IF(count(1) = {k}, min(score), NULL) AS floor")
    )
    bounded_queries = queries.join(lower_bounds, "vec_id", "left")
    bounded_queries = bounded_queries.withColumn(
        "floor", expr(f"coalesce(floor, {LOWEST}L)")
    )
    remaining_matches = search(
        _with_candidate_blocks(bounded_queries, blocks), blocks.filter("block > 0")
    )
    top_matches = top_per_key(
        initial_matches.union(remaining_matches),
        ["query_id"],
        [desc("score"), "vec_id"],
        k,
    )
    return top_matches.selectExpr("query_id", "place AS rank", "vec_id", "score")


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    valid_df = rows.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    return valid_df.selectExpr(
        "BIGINT(vec_id) AS vec_id", "CAST(vector AS ARRAY<BIGINT>) AS vector"
    )


def _materialize_with_norms(rows: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    return written(
        rows.selectExpr("*", _L2_NORM_SQL), dimensions="greatest(max(size(vector)), 1)"
    )


def _with_candidate_blocks(queries: DataFrame, blocks: DataFrame) -> DataFrame:
    """Pair each query with every block after the first whose maximum norm could reach its lower bound."""
    max_norms = blocks.groupBy("block").max("length").toArrow()[1].to_numpy()
    sorted_norms = queries.sparkSession.sparkContext.broadcast(
        np.sort(max_norms)
    )  # One value per block.

    def count_candidate_blocks(required_norms: pa.Array) -> pa.Array:
        return pa.array(
            len(sorted_norms.value)
            - np.searchsorted(sorted_norms.value, required_norms)
        )

    required_norm = expr(f"floor / greatest(length, 1) * {1 - TOLERANCE}D")
    counted_df = queries.withColumn(
        "reach", arrow_udf(count_candidate_blocks, "long")(required_norm)
    )
    return counted_df.withColumn(
        "block", expr("explode(IF(reach > 1, sequence(1, reach - 1), NULL))")
    )


def _search(
    k: int,
    dimensions: int,
    num_query_blocks: int,
    queries: DataFrame,
    vectors: DataFrame,
) -> DataFrame:
    """Return each query's top k matches within each `block` it is assigned to."""
    hash_block_expr = f"pmod(xxhash64(vec_id), {num_query_blocks}) AS query_block"
    all_blocks_expr = f"explode(sequence(0L, {num_query_blocks - 1})) AS query_block"
    bucketed_queries = queries.selectExpr(
        hash_block_expr, "block", "vec_id", "vector", "floor"
    )
    replicated_vectors = vectors.selectExpr(
        all_blocks_expr, "block", "vec_id", "vector"
    )
    block_pairs = bucketed_queries.groupBy("query_block", "block").cogroup(
        replicated_vectors.groupBy("query_block", "block")
    )
    schema = ", ".join(f"{name} long" for name in _MATCH_COLUMNS)
    return block_pairs.applyInArrow(partial(_search_block, k, dimensions), schema)


def _search_block(
    k: int, dimensions: int, queries: pa.Table, vectors: pa.Table
) -> pa.Table:
    query_block = Vectors.of(queries, dimensions)
    vector_block = Vectors.of(vectors, dimensions)
    matches = find_top_k_products(
        query_block, queries["floor"].to_numpy(), vector_block, k
    )
    columns = np.concatenate(
        [np.zeros((len(_MATCH_COLUMNS), 0), np.int64), *matches], axis=1
    )
    return pa.table(dict(zip(_MATCH_COLUMNS, columns)))
