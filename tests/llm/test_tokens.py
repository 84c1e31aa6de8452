"""Tests for the library encoder, byte-level BPE, and the word cache used by both."""

import random
from functools import cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from rowfence.llm import queries
from rowfence.llm.arrays import flatten_binary
from rowfence.llm.byte_bpe import ByteBpe
from rowfence.llm.merge_tree import NO_TOKEN, PairRanks, merge_pieces
from rowfence.llm.tokenizing import LibraryEncoder, WordCache, get_tokenizer_path
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.llm.plain import ids_to_bytes, encode_with_library, encode_with_bpe_ranks

EDGE_CASE_TEXT_STRATEGY = st.text(
    " \n\t'sa1.É\u0301\u00a0\u0085\u2003\u3000\x1c\u180e\u200b🙂", max_size=30
)


@cache
def word_cache(name: str) -> WordCache:
    return WordCache(
        LibraryEncoder(Path(get_tokenizer_path(name)).read_text()), capacity=2000
    )


def make_tiktoken_encoder(vocabulary: ByteBpe):
    encoding = tiktoken.Encoding(
        "own",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: ids_to_bytes(encoding.encode_ordinary(text or ""))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, database=None)
@given(
    st.lists(
        EDGE_CASE_TEXT_STRATEGY | st.text() | st.sampled_from(EDGE_CASE_TEXTS[1:]),
        min_size=1,
        max_size=8,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    ids = word_cache(name)(pa.array([text.encode() for text in texts]))
    assert ids.to_pylist() == [
        ids_to_bytes(encode_with_library(name, text)) for text in texts
    ]


@pytest.mark.parametrize("pieces", [3, 400], ids=["single trees", "forests"])
def test_merges_leftmost_lowest_rank_pair_first(pieces):
    rng = random.Random(pieces)
    merged_tokens = {
        bytes(rng.choices(b"ab", k=rng.randint(2, 6))): None for _ in range(60)
    }
    ranks = {
        token: n
        for n, token in enumerate([*(bytes([b]) for b in range(256)), *merged_tokens])
    }
    texts = [bytes(rng.choices(b"aab", k=rng.randint(0, 70))) for _ in range(pieces)]
    expected = [token for text in texts for token in encode_with_bpe_ranks(text, ranks)]
    tokens = merge_pieces(*flatten_binary(pa.array(texts)), PairRanks(ranks))
    assert tokens[tokens != NO_TOKEN].tolist() == expected


def test_sample_documents_match_tiktoken_and_round_trip(spark, sample_dir):
    encode = make_tiktoken_encoder(
        ByteBpe.load(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    )
    expected = [
        (
            doc_id,
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in read_sample_rows(sample_dir)
        for ids in [encode(text)]
    ]
    assert_rows_equal(queries.bpe_round_trip(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "arguments",
    [("byte_bpe_50k.tiktoken",), ("byte_bpe_multi_50k.tiktoken", r"\S+\s?|\s+")],
    ids=["word pattern", "another pattern"],
)
def test_edge_case_rows_round_trip(spark, arguments):
    vocabulary = ByteBpe.load(get_tokenizer_path(arguments[0]), *arguments[1:])
    rows = [*make_edge_case_rows(), (99, generate_text(9, 9000).replace(" ", ""))]
    encode = make_tiktoken_encoder(vocabulary)
    result = vocabulary.round_trip(documents(spark, rows)).select(
        "doc_id", "ids", "decoded"
    )
    assert_rows_equal(
        result, [(doc_id, encode(text), (text or "").encode()) for doc_id, text in rows]
    )
    assert_rows_equal(vocabulary.round_trip(documents(spark, [])), [])


def test_decode_raises_on_unknown_token_id(spark, frame):
    vocabulary = ByteBpe({bytes([byte]): byte for byte in range(256)})
    df = frame("ids binary", [(np.array([65, 256], "<u4").tobytes(),)])
    with pytest.raises(PythonException, match="IndexError"):
        df.select(vocabulary.decode(spark)).collect()
