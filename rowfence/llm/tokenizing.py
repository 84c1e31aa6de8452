"""Encode text as token ids, stored as little-endian unsigned 32-bit integers."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, octet_length

from rowfence.llm.arrays import (
    to_binary_array,
    flatten_binary,
    lengths_to_offsets,
    iter_text_slices,
)
from rowfence.llm.rows import text_bytes
from rowfence.llm.workers import ship_library

TOKEN_ID_DTYPE = np.dtype("<u4")
ENCODE_BATCH_BYTES = 4 << 20

# Maps a binary array of texts to a binary array of their token ids.
Encoder = Callable[[pa.Array], pa.Array]

_LIBRARY_CALL_BYTES = 64 << 10
_WHITE_SPACE = [
    chr(code_point).encode()
    for code_point in range(0x3001)
    if chr(code_point).isspace()
]


@dataclass(frozen=True)
class Vocabulary:
    """A `tokenizers` definition file and the EOS token id appended to each document.

    Set `splits_words` if the tokenizer adds no prefix to a text and always starts a new token at
    the word boundaries `WordCache` uses. Each distinct word is then encoded only once.
    """

    file: str
    end_id: int
    splits_words: bool = False

    def encoder(self) -> Encoder:
        """Build an encoder that encodes the full text and appends EOS.

        Special token strings in the input are treated as plain text.
        """
        library_encoder = LibraryEncoder(Path(self.file).read_text(encoding="utf-8"))
        encoder = (
            WordCache(library_encoder.encode_words)
            if self.splits_words
            else library_encoder
        )
        return partial(
            _encode_with_eos,
            encoder,
            self.end_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little"),
        )


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_count(token_ids: Column | str) -> Column:
    return (octet_length(token_ids) / TOKEN_ID_DTYPE.itemsize).cast("long")


def broadcast_encoder(spark: SparkSession, encoder: Encoder) -> Broadcast[Encoder]:
    """Broadcast an encoder so that each worker reuses it and its cache across tasks."""
    ship_library(spark)
    return spark.sparkContext.broadcast(encoder)


def encode_text(
    spark: SparkSession, encoder: Encoder, text: Column | str = "text"
) -> Column:
    """Return a column of token ids for `text`, treating null as empty."""
    encoder_broadcast = broadcast_encoder(spark, encoder)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(
            encoder_broadcast.value, iter_text_slices(batches, ENCODE_BATCH_BYTES)
        )

    return arrow_udf(encode, "binary")(text_bytes(text))


class LibraryEncoder:
    """An encoder backed by the `tokenizers` library, built from a tokenizer's JSON definition."""

    def __init__(self, definition: str):
        self._definition = definition

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Each Spark task has one core.
        tokenizer = tokenizers.Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            map(self._encode, iter_text_slices([texts], _LIBRARY_CALL_BYTES))
        )

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Encode individual words, concatenating them first because the library is much faster that way."""
        return pa.concat_arrays(
            map(self._encode_joined, iter_text_slices([words], _LIBRARY_CALL_BYTES))
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            _decode_texts(texts), add_special_tokens=False
        )
        return to_binary_array(
            _flatten_token_ids(encodings), lengths_to_offsets(list(map(len, encodings)))
        )

    def _encode_joined(self, words: pa.Array) -> pa.Array:
        (data, offsets), strings = flatten_binary(words), _decode_texts(words)
        text_bounds = np.flatnonzero(~_word_boundary_mask(data)[offsets])
        texts = ["".join(strings[start:stop]) for start, stop in pairwise(text_bounds)]
        encodings = self._tokenizer.encode_batch(texts, add_special_tokens=False)
        word_bounds = lengths_to_offsets(list(map(len, strings)))
        spans = chain.from_iterable(encoding.offsets for encoding in encodings)
        token_ends = np.fromiter(map(itemgetter(1), spans), np.int64)
        token_ends += word_bounds[text_bounds[:-1]].repeat(list(map(len, encodings)))
        return to_binary_array(
            _flatten_token_ids(encodings),
            np.searchsorted(token_ends, word_bounds, "right"),
        )


class WordCache:
    """A caching encoder that splits texts into words and encodes only the cache misses.

    Texts are split at a space after non-whitespace, and at a comma or full stop after a-z.
    When the cache exceeds `capacity` bytes, the least frequently used half is evicted.
    """

    def __init__(self, encoder: Encoder, capacity: int = 32 << 20):
        self._encoder = encoder
        self._capacity = capacity
        self._words = self._ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int32)

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_binary(texts)
        is_boundary = _word_boundary_mask(data)
        is_boundary[offsets] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_bounds).dictionary_encode()
        cache_indices = self._entries(words.dictionary)
        token_ids, id_offsets = flatten_binary(
            self._ids.take(cache_indices).take(words.indices)
        )
        self._forget()
        return to_binary_array(
            token_ids, id_offsets[np.searchsorted(word_bounds, offsets)]
        )

    def _entries(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and inserting any misses."""
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        self._uses[hits] += 1
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = distinct_words.take(misses)
            self._ids = pa.concat_arrays([self._ids, self._encoder(new_words)])
            self._words = pa.concat_arrays([self._words, new_words])
            self._uses = np.append(self._uses, np.ones(len(misses), np.int32))
        return cache_indices

    def _forget(self) -> None:
        while (
            len(self._words) and self._words.nbytes + self._ids.nbytes > self._capacity
        ):
            retained_indices = np.sort(np.argsort(-self._uses)[: len(self._uses) // 2])
            self._words, self._ids = self._words.take(retained_indices), self._ids.take(
                retained_indices
            )
            self._uses = self._uses[retained_indices]


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of `WordCache` split points, with one entry per byte plus one for the end."""
    is_whitespace_suffix = np.zeros((256, 256), bool)
    for character in _WHITE_SPACE:
        is_whitespace_suffix[
            character[-2] if len(character) > 1 else slice(None), character[-1]
        ] = True
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[2:] == ord(" "))
    is_boundary[spaces + 2] = ~is_whitespace_suffix[data[spaces], data[spaces + 1]]
    punctuation = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord(".")))
    is_boundary[punctuation + 1] = (data[punctuation] >= ord("a")) & (
        data[punctuation] <= ord("z")
    )
    return is_boundary


def _decode_texts(texts: pa.Array) -> list[str]:
    return [
        text.decode(errors="replace") for text in texts.to_numpy(zero_copy_only=False)
    ]


def _flatten_token_ids(encodings: list[tokenizers.Encoding]) -> np.ndarray:
    return np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_ID_DTYPE
    )


def _encode_with_eos(encoder: Encoder, eos_bytes: bytes, texts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(encoder(texts), eos_bytes, b"")
