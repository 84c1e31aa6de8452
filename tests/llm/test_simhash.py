import math
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from rowfence.llm import pigeonhole, queries
from rowfence.llm.hashing import xxh64
from rowfence.llm.pigeonhole import (
    PigeonholeIndex,
    allocate_thresholds,
    find_spanning_edges,
)
from rowfence.llm.simhash import drop_near_duplicates, find_near_duplicates
from rowfence.llm.workers import ship_library
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm import plain
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)


def make_fingerprint_df(spark, fingerprints):
    ship_library(spark)
    signed = np.array(sorted(set(fingerprints)), np.uint64).view(np.int64)
    return spark.createDataFrame(pa.table({"fingerprint": signed})).coalesce(3)


def flip_random_bits(value, rng, max_bits):
    return value ^ sum(
        1 << bit for bit in rng.sample(range(64), rng.randint(1, max_bits))
    )


def expected_groups(rows):
    """Return the document id, unsigned fingerprint and group id for each row."""
    doc_fingerprints = [(doc_id, plain.compute_simhash(text)) for doc_id, text in rows]
    group_ids = {}
    for component in plain.find_hamming_components(
        [fingerprint for _, fingerprint in doc_fingerprints], 4
    ):
        doc_ids = (
            doc_id
            for doc_id, fingerprint in doc_fingerprints
            if fingerprint in component
        )
        group_ids |= dict.fromkeys(
            component,
            min(doc_ids, key=lambda doc_id: math.inf if doc_id is None else doc_id),
        )
    return [
        (doc_id, fingerprint, group_ids[fingerprint])
        for doc_id, fingerprint in doc_fingerprints
    ]


def test_vectorized_xxh64_matches_library_across_lengths():
    data = np.random.default_rng(0).integers(256, size=700, dtype=np.uint8)
    starts, lengths = np.array(list(product(range(330, 400), range(301)))).T
    expected = [
        xxh64_intdigest(data[start : start + length], 42)
        for start, length in zip(starts, lengths)
    ]
    assert xxh64(data, starts, lengths, 42).tolist() == expected


def test_allocated_thresholds_minimize_cost_under_sum_constraint():
    costs = np.random.default_rng(0).random((3, 6, 50)).cumsum(axis=1)
    thresholds = allocate_thresholds(costs)
    assert (thresholds.sum(axis=0) == 4 - 3 + 1).all()
    allocations = [
        list(allocation)
        for allocation in product(range(6), repeat=3)
        if sum(allocation) == 5
    ]
    min_costs = np.min(
        [costs[range(3), allocation].sum(axis=0) for allocation in allocations], axis=0
    )
    actual_costs = np.take_along_axis(costs, thresholds[:, None] + 1, axis=1).sum(
        axis=(0, 1)
    )
    assert actual_costs == pytest.approx(min_costs)


def test_correlated_bits_share_a_partition_that_is_not_probed(spark):
    rng = random.Random(0)
    correlated_mask = sum(1 << bit for bit in range(0, 64, 4))
    fingerprints = [
        rng.getrandbits(64) & ~correlated_mask | correlated_mask * (n % 2)
        for n in range(20_000)
    ]
    index = PigeonholeIndex.fit(make_fingerprint_df(spark, fingerprints), 4, None)
    assert sorted(index.partitions[0]) == list(range(0, 64, 4))
    thresholds = allocate_thresholds(
        index.costs(np.array(fingerprints, np.uint64).view(np.int64))
    )
    assert (thresholds[0] == -1).all()


@pytest.mark.parametrize(
    ("distance", "partitions"), [(4, None), (4, 2), (3, 3), (1, 6)]
)
def test_components_match_brute_force_for_chains_and_dense_cluster(
    spark, distance, partitions
):
    rng = random.Random(distance)
    fingerprints = [flip_random_bits(1 << 63, rng, 5) for _ in range(500)]
    for _ in range(60):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(8):
            fingerprints.append(flip_random_bits(fingerprints[-1], rng, 6))
    fingerprints_df = make_fingerprint_df(spark, fingerprints)
    nodes = [fingerprint for (fingerprint,) in collect_sorted_rows(fingerprints_df)]
    edges = collect_sorted_rows(
        find_spanning_edges(fingerprints_df, distance, partitions, tile=40)
    )
    assert plain.find_connected_components(
        nodes, edges
    ) == plain.find_hamming_components(nodes, distance)
    assert len(edges) <= 8 * len(nodes)


def test_prunes_most_comparisons_for_adjacent_dense_clusters(spark, monkeypatch):
    rng = random.Random(0)
    comparison_counts = []
    original_tiles = pigeonhole._tiles
    fingerprints = [
        flip_random_bits(centre, rng, 3) for centre in (0, 0x1FF) for _ in range(1500)
    ]

    def tiles_spy(*args):
        pair_count_df = original_tiles(*args).selectExpr(
            "sum(size(entries) * size(probes))"
        )
        comparison_counts.append(pair_count_df.first()[0])
        return original_tiles(*args)

    monkeypatch.setattr(pigeonhole, "_tiles", tiles_spy)
    fingerprints_df = make_fingerprint_df(spark, fingerprints)
    nodes = [fingerprint for (fingerprint,) in collect_sorted_rows(fingerprints_df)]
    expected = plain.find_hamming_components(nodes, 4)
    for tile_size in (10_000, 50):
        assert (
            plain.find_connected_components(
                nodes,
                collect_sorted_rows(
                    find_spanning_edges(fingerprints_df, 4, tile=tile_size)
                ),
            )
            == expected
        )
    assert comparison_counts[1] < comparison_counts[0] / 2


def test_sample_documents_match_brute_force(spark, sample_dir):
    groups = expected_groups(read_sample_rows(sample_dir))
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in groups
    ]
    assert_rows_equal(queries.near_copies(spark, sample_dir), expected)


def test_deduplicates_edge_cases_and_near_duplicates(spark):
    near_duplicates = [(50 + n, f"{generate_text(7, 2000)} edit{n}") for n in range(30)]
    rows = [*make_edge_case_rows(), *near_duplicates]
    groups = expected_groups(rows)
    docs_df = documents(spark, rows)
    expected_signed = [
        (doc_id, fingerprint - (fingerprint >> 63 << 64), group_id)
        for doc_id, fingerprint, group_id in groups
    ]
    assert_rows_equal(find_near_duplicates(docs_df), expected_signed)
    expected_deduped = {
        (*row, "mine")
        for row, (doc_id, _, group_id) in zip(rows, groups)
        if doc_id == group_id
    }
    assert len(expected_deduped) < len(make_edge_case_rows())
    assert_rows_equal(
        drop_near_duplicates(docs_df).select("doc_id", "text", "fingerprint"),
        list(expected_deduped),
    )


def test_handles_empty_corpus(spark):
    assert_rows_equal(drop_near_duplicates(documents(spark, [])), [])
