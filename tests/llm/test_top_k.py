import numpy as np
import pytest

from rowfence.llm import expected_sql, queries
from rowfence.llm.norm_buckets import HIGHEST, LOWEST, Vectors, find_candidates
from rowfence.llm.top_k import quantize_embeddings, top_inner_products
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.corpora import run_sql, with_internal_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_vectors, vectors, k):
    for query_id, query in query_vectors:
        scores = [
            (
                -min(max(sum(a * b for a, b in zip(query, vector)), LOWEST), HIGHEST),
                vec_id,
            )
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -negated_score


def test_nearest_embeddings_match_sql_on_sample_data(spark, sample_dir):
    result = queries.nearest_embeddings(spark, sample_dir)
    assert_rows_equal(result, run_sql(expected_sql.NEAREST_EMBEDDINGS, sample_dir))
    assert "Cartesian" not in get_physical_plan(
        result
    ) and "NestedLoop" not in get_physical_plan(result)


def test_handles_skewed_norms_ties_and_negative_scores_across_blocks(frame):
    rng = np.random.default_rng(0)
    values = (np.abs(rng.normal(size=(900, 4))) * rng.lognormal(2, 1, (900, 1))).astype(
        int
    )
    values[::3] = values.max(axis=0) // 3
    vectors = list(enumerate(values.tolist()))
    query_vectors = [
        *vectors[::7],
        (-1, [0, 0, 0, 0]),
        (-2, [-5, -1, -2, -9]),
        (-3, [9, -9, 0, 1]),
    ]
    result = top_inner_products(
        frame(VECTOR_SCHEMA, query_vectors),
        frame(VECTOR_SCHEMA, vectors),
        6,
        block_values=300,
    )
    assert_rows_equal(result, list(brute_force_top_k(query_vectors, vectors, 6)))


@pytest.mark.parametrize(
    ("cosine", "most_left"), [(-0.5, 1), (0.5, 1), (0.95, 0.1), (1.1, 0)]
)
def test_pruning_keeps_all_vectors_meeting_threshold(cosine, most_left):
    directions = np.random.default_rng(1).normal(size=(400, 5))
    values = (1000 * directions / np.linalg.norm(directions, axis=1)[:, None]).astype(
        np.int64
    )
    bucket = Vectors(np.arange(400), values, np.linalg.norm(values, axis=1))
    bucket = bucket[np.argsort(-bucket.lengths)]
    candidate_mask = np.zeros((400, 400), bool)
    for query_indices, is_candidate in find_candidates(
        bucket, np.full(400, int(cosine * 1e6)), bucket
    ):
        candidate_mask[query_indices] = is_candidate
    assert candidate_mask[bucket.values @ bucket.values.T >= cosine * 1e6].all()
    assert candidate_mask.mean() <= most_left


def test_handles_edge_case_vectors(frame):
    valid_vectors = [
        (1, [3, 4]),
        (1, [3, 4]),
        (2, []),
        (3, [1, 1, 7]),
        (4, [2**61 + 1, 1]),
        (5, [-8, 0]),
    ]
    df = with_internal_columns(
        frame(
            VECTOR_SCHEMA, [*valid_vectors, (6, None), (7, [1, None]), (None, [9, 9])]
        )
    )
    assert_rows_equal(
        top_inner_products(df, df, 20),
        list(brute_force_top_k(valid_vectors[1:], valid_vectors, 20)),
    )
    assert_rows_equal(top_inner_products(df, df.limit(0), 20), [])
    assert_rows_equal(top_inner_products(df.limit(0), df, 20), [])


def test_only_finite_embeddings_are_quantized(frame):
    edge_cases = [None, [None], [1.0, float("nan")], [float("-inf")], [-0.01, 0.5], []]
    embeddings_df = frame(
        "vec_id long, embedding array<float>", list(enumerate(edge_cases))
    )
    assert_rows_equal(quantize_embeddings(embeddings_df, 64), [(4, [-1, 32]), (5, [])])
