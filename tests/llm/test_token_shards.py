from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from rowfence.llm import queries
from rowfence.llm.token_shards import TokenShards
from rowfence.llm.tokenizing import Vocabulary, get_tokenizer_path
from rowfence.llm.wavelet import WaveletMatrix
from tests.compare import assert_rows_equal
from tests.llm.corpora import documents, make_edge_case_rows, read_sample_rows
from tests.llm.plain import ids_to_bytes, encode_with_library

TOKENIZER = "byte_bpe_50k.json"


@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 70_000])
@pytest.mark.parametrize("alphabet", [1, 2, 300, 1 << 16, 1 << 32])
def test_wavelet_matrix_queries_match_numpy(size, alphabet):
    rng = np.random.default_rng(size)
    tokens = np.append(rng.integers(alphabet, size=20), [0, alphabet - 1])
    ids = rng.choice(tokens, size).astype(np.uint32)
    original = WaveletMatrix.of(ids)
    matrix = WaveletMatrix.from_buffers(
        size, original.planes.tobytes(), original.directory.tobytes()
    )
    assert np.array_equal(matrix.decode(), ids)
    assert np.array_equal(matrix.access(np.arange(size)[::-97]), ids[::-97])
    for token in [*tokens[-4:].tolist(), alphabet, -1]:
        positions = np.flatnonzero(ids.astype(np.int64) == token)
        assert matrix.rank(token) == len(positions)
        assert matrix.rank(token, size // 2) == np.count_nonzero(positions < size // 2)
        assert np.array_equal(
            matrix.select(token, np.arange(len(positions))), positions
        )


def test_sample_documents_round_trip_through_shards(spark, sample_dir):
    rows = sorted(read_sample_rows(sample_dir))
    encoded_docs = [[*encode_with_library(TOKENIZER, text), 2] for _, text in rows]
    offsets = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (doc_id, offset, len(token_ids), crc32(ids_to_bytes(token_ids)))
        for (doc_id, _), offset, token_ids in zip(rows, offsets, encoded_docs)
    ]
    assert_rows_equal(queries.token_files(spark, sample_dir), expected)


def test_lookups_on_edge_case_rows_across_multiple_shards(spark, tmp_path):
    vocabulary = Vocabulary(get_tokenizer_path(TOKENIZER), end_id=70_000)
    shards = TokenShards.write(
        documents(spark, make_edge_case_rows()), str(tmp_path), vocabulary, 100
    )
    stored_rows = shards.documents().orderBy("start").collect()
    expected = [
        (n, ids_to_bytes([*encode_with_library(TOKENIZER, text), 70_000]))
        for n, text in make_edge_case_rows()
    ]
    assert_rows_equal(shards.documents().select("doc_id", "ids"), expected)
    assert [row.doc_id for row in stored_rows] == [
        None,
        *sorted(n for n, _ in expected[:-1]),
    ]
    lengths = [len(row.ids) // 4 for row in stored_rows]
    assert [row.start for row in stored_rows] == list(
        accumulate(lengths[:-1], initial=0)
    )

    tables = [
        pq.read_table(file) for file in sorted((tmp_path / "shards").glob("*.parquet"))
    ]
    assert len(tables) > 4 and {len(table) for table in tables} == {1}
    assert [n for table in tables for n in table["doc_ids"][0].as_py()] == [
        r.doc_id for r in stored_rows
    ]

    corpus = np.frombuffer(b"".join(row.ids for row in stored_rows), "<u4").tolist()
    doc_id_by_position = [
        row.doc_id for row, length in zip(stored_rows, lengths) for _ in range(length)
    ]
    tokens = [corpus[3], 70_000, 60_000]
    positions = range(-5, len(corpus) + 500, 331)
    assert_rows_equal(
        shards.count(tokens), [(token, corpus.count(token)) for token in tokens]
    )
    expected_occurrences = [
        (token, pos, doc_id_by_position[pos])
        for pos, token in enumerate(corpus)
        if token in tokens
    ]
    assert_rows_equal(shards.occurrences(tokens), expected_occurrences)
    expected_tokens = [
        (pos, corpus[pos]) for pos in positions if 0 <= pos < len(corpus)
    ]
    assert_rows_equal(shards.tokens_at(positions), expected_tokens)


def test_handles_empty_corpus(spark, tmp_path):
    vocabulary = Vocabulary(get_tokenizer_path(TOKENIZER), end_id=2)
    assert_rows_equal(
        TokenShards.write(documents(spark, []), str(tmp_path), vocabulary).documents(),
        [],
    )
