"""Brute-force reference implementations of the operators, based on their definitions."""

from __future__ import annotations

import math
import re
from functools import cache
from itertools import combinations, groupby, pairwise

import numpy as np
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from rowfence.llm.tokenizing import get_tokenizer_path
from tests.llm.corpora import Rows


def ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def encode_with_library(name: str, text: str | None) -> list[int]:
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


@cache
def _tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def encode_with_bpe_ranks(text: bytes, ranks: dict[bytes, int]) -> list[int]:
    tokens = [bytes([byte]) for byte in text]
    while mergeable := ranks.keys() & (pairs := [a + b for a, b in pairwise(tokens)]):
        index = pairs.index(min(mergeable, key=ranks.get))
        tokens[index : index + 2] = [pairs[index]]
    return [ranks[token] for token in tokens]


def pack_best_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    unpacked, bins = sorted(lengths, reverse=True), []
    while unpacked:
        current_bin = []
        for length in list(unpacked):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                unpacked.remove(length)
        available = capacity - sum(current_bin[:-1])
        pairs = [
            (a + b, b, a)
            for a, b in combinations(unpacked, 2)
            if current_bin[-1] < a + b <= available
        ]
        if pairs and len(current_bin) > 1:
            unpacked = sorted([*unpacked, current_bin.pop()], reverse=True)
            for length in max(pairs)[1:]:
                current_bin.append(length)
                unpacked.remove(length)
        bins.append(sorted(current_bin))
    return bins


def compute_simhash(text: str | None, shingle_words: int = 4) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + shingle_words]).encode(), 42)
        for i in starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def find_connected_components(nodes: list, edges: list[tuple]) -> set[frozenset]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return set(map(frozenset, components.values()))


def find_hamming_components(
    fingerprints: list[int], max_distance: int
) -> set[frozenset]:
    pairs = combinations(set(fingerprints), 2)
    edges = [
        (a, b) for a, b in pairs if ((a ^ b) % (1 << 64)).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


def deduplicate_passages(
    rows: Rows, window: int
) -> list[tuple[int | None, list[dict], bytes]]:
    """Return the document id, removed spans and remaining bytes for each row."""
    texts = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_occurrence = {}
    for sort_key, data in sorted(texts):
        for start in range(len(data) - window + 1):
            first_occurrence.setdefault(data[start : start + window], sort_key)
    result = []
    for (doc_id, _), (sort_key, data) in zip(rows, texts):
        is_removed = [False] * len(data)
        for start in range(len(data) - window + 1):
            if first_occurrence[data[start : start + window]] < sort_key:
                is_removed[start : start + window] = [True] * window
        runs = groupby(range(len(data)), is_removed.__getitem__)
        removed_spans = [list(run) for removed, run in runs if removed]
        remaining_bytes = bytes(
            byte for byte, removed in zip(data, is_removed) if not removed
        )
        result.append(
            (
                doc_id,
                [{"start": span[0], "length": len(span)} for span in removed_spans],
                remaining_bytes,
            )
        )
    return result
