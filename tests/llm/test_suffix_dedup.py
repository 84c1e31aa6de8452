import random
import tracemalloc
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sha2, when

from rowfence.llm import queries
from rowfence.llm.anchors import route_pieces
from rowfence.llm.induced_sort import PADDING, sort_suffixes
from rowfence.llm.spill import MemoryBudget, PriorityQueue
from rowfence.llm.suffix_dedup import (
    PassageSearchConfig,
    remove_repeated_passages,
    find_repeated_passages,
)
from rowfence.llm.workers import ship_library
from tests.compare import assert_rows_equal
from tests.llm import plain
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)

BYTE_STRINGS = st.lists(st.sampled_from(b"\x00ab\xff"), max_size=6).map(
    bytes
) | st.binary(max_size=12)


@settings(deadline=None, database=None, max_examples=60)
@given(
    runs=st.lists(st.tuples(BYTE_STRINGS, st.integers(1, 12)), max_size=6),
    copies=st.integers(1, 3),
    cap=st.sampled_from([1, 9, 50, 400]),
    memory=st.sampled_from([8 << 10, 40 << 10, 1 << 20]),
)
def test_induced_sort_matches_naive_suffix_sort(runs, copies, cap, memory):
    text = b"".join(unit * count for unit, count in runs) * copies
    suffixes = sorted((text[start:] for start in range(len(text))), reverse=True)
    lcp_lengths = [
        min(len(commonprefix(pair)), cap) for pair in zip([b"", *suffixes], suffixes)
    ]
    blocks = sort_suffixes(
        np.frombuffer(text + bytes(PADDING), np.uint8), cap, MemoryBudget(memory)
    )
    actual = [
        (text[row["position"] :], row["lcp"]) for block in blocks for row in block
    ]
    assert actual == list(zip(suffixes, lcp_lengths))


def test_sorts_large_shard_within_memory_budget(tmp_path):
    text = (generate_text(0, 40_000) * 2 + "z" * 100_000).encode()
    (tmp_path / "shard").write_bytes(text + bytes(PADDING))
    budget = MemoryBudget(4 << 20)
    suffix_count = 0
    previous_prefix = b"\xff"
    tracemalloc.start()
    for block in sort_suffixes(np.memmap(tmp_path / "shard", mode="r"), 50, budget):
        prefix = text[block["position"][0] :][:200]
        assert prefix <= previous_prefix
        suffix_count = suffix_count + len(block)
        previous_prefix = prefix
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert suffix_count == len(text)
    assert peak_bytes < 1.5 * budget.memory_bytes


def test_priority_queue_is_stable_across_spills():
    records = np.zeros(1000, [("key", "i4"), ("arrival", "i4")])
    records["key"], records["arrival"] = np.arange(1000) % 3, np.arange(1000)
    queue = PriorityQueue(np.array([1], "i4"), records.dtype, MemoryBudget(4096))
    for block in np.split(records, 20):
        queue.push(block)
    assert np.concatenate(list(queue.drain())).tolist() == sorted(records.tolist())


def test_passage_removals_match_brute_force_on_sample_documents(spark, sample_dir):
    expected = [
        (
            doc_id,
            len(deduplicated) + removed_bytes,
            removed_bytes,
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, spans, deduplicated in plain.deduplicate_passages(
            read_sample_rows(sample_dir), 50
        )
        for removed_bytes in [sum(span["length"] for span in spans)]
    ]
    assert_rows_equal(queries.passage_removals(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "search",
    [
        PassageSearchConfig(),
        PassageSearchConfig(
            shard_bytes=20_000, memory_bytes=1 << 20, fan_in_bits=3, chunk_bytes=30_000
        ),
        PassageSearchConfig(window=7, fan_in_bits=4),
    ],
    ids=["defaults", "spread and spilled", "short window"],
)
def test_handles_edge_cases_and_heavily_duplicated_passage(spark, search):
    rng = random.Random(0)
    passage = generate_text(6, 40)
    excerpt_rows = [
        (
            n,
            generate_text(n, 3)
            + passage[rng.randrange(30) : -rng.randrange(1, 150)]
            + "-" * (n % 70),
        )
        for n in range(300, 100, -1)
    ]
    window = "x" * 25 + "y" * 25
    boundary_rows = enumerate(
        [window[:-1], window[:25], window[25:], window, window], start=400
    )
    rows = [*make_edge_case_rows(), *excerpt_rows, *boundary_rows, (None, passage)]
    result = find_repeated_passages(documents(spark, rows), search)
    expected = [
        (*row, "mine") for row in plain.deduplicate_passages(rows, search.window)
    ]
    assert_rows_equal(result.select("doc_id", "spans", "kept", "chunk"), expected)


def test_routing_bounds_route_size_and_skips_unique_text(spark):
    ship_library(spark)
    text = when(col("id") % 2 == 0, generate_text(0, 30)).otherwise(
        sha2(F.hex("id"), 256)
    )
    df = spark.range(4000).select(
        expr("INT(id % 7) AS chunk"),
        expr("id AS doc_id"),
        text.cast("binary").alias("text"),
        expr("0 AS row"),
    )
    pieces = route_pieces(df.groupBy("chunk"), 3, window=50, fan_in_bits=6).toPandas()
    assert sorted(pieces.doc_id) == list(range(0, 4000, 2))
    assert pieces.groupby("route").size().max() < 2 * 64


def test_passage_removal_keeps_valid_utf8_and_drops_emptied_documents(spark):
    passage = generate_text(8, 20)
    rows = [
        (1, f"ä{passage}é"),
        (2, f"aФ{passage}èb"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    deduplicated_df = remove_repeated_passages(documents(spark, rows, clashing=False))
    assert_rows_equal(deduplicated_df, [rows[0], (2, "ab"), (4, None), (5, "")])


def test_handles_empty_corpus(spark):
    assert_rows_equal(find_repeated_passages(documents(spark, [])), [])
