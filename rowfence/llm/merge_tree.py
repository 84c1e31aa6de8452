"""Byte-pair encoding (BPE) merges using a segment tree over the byte positions of each piece.

The leaf at a token's start position stores the merge rank of that token and the next, with the
position packed into the low bits. Each internal node stores the minimum of its children, so the
root identifies the leftmost pair with the lowest rank. A merge updates three leaves (the merged
token, its left neighbour and the removed right token) and their ancestors, so a piece of n bytes
takes O(n log n) time.
"""

from __future__ import annotations

from array import array
from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pandas as pd

from rowfence.llm.arrays import concat_ranges

NO_TOKEN = -1

_NO_PAIR = (1 << 31) - 1
_LOW_32_MASK = (1 << 32) - 1
_EMPTY_LEAF = _NO_PAIR << 32
_LEAVES_PER_FOREST = 1 << 17
_MIN_FOREST_SIZE = 16


class PairRanks:
    """Lookup table from a token pair to the rank of the merged token. A token's id is its rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.of_byte = np.array([ranks[bytes([byte])] for byte in range(256)], np.int64)
        self.of_pair = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }

    @cached_property
    def _table(self) -> tuple[pd.Index, np.ndarray]:
        keys = pd.Index(np.fromiter(self.of_pair, np.int64))
        return keys, np.array([*self.of_pair.values(), _NO_PAIR], np.int64)

    def of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, ranks = self._table
        return ranks[keys.get_indexer(left << 32 | right)]


def merge_pieces(data: np.ndarray, offsets: np.ndarray, ranks: PairRanks) -> np.ndarray:
    """Apply BPE merges and return the id of the token starting at each byte, or NO_TOKEN.

    Pieces with the same tree height are merged in batches when there are enough of them to benefit
    from vectorization.
    """
    tokens = ranks.of_byte[data]
    lengths = np.diff(offsets)
    heights = np.frexp(np.maximum(lengths - 1, 0))[1]
    for height in np.unique(heights[heights > 0]).tolist():
        piece_indices = np.flatnonzero(heights == height)
        batch_size = max(_LEAVES_PER_FOREST >> height, 1)
        for batch in np.split(
            piece_indices, range(batch_size, len(piece_indices), batch_size)
        ):
            if len(batch) >= _MIN_FOREST_SIZE:
                positions = concat_ranges(offsets[batch], lengths[batch])
                tokens[positions] = _merge_forest(
                    tokens[positions], lengths[batch], height, ranks
                )
            else:
                for start, end in zip(offsets[batch], offsets[batch + 1]):
                    tokens[start:end] = _merge_tree(tokens[start:end], height, ranks)
    return tokens


def _merge_tree(initial_tokens: np.ndarray, height: int, ranks: PairRanks) -> array:
    """Apply BPE merges to one piece. Node i has children 2i and 2i + 1; leaves are stored last."""
    size = len(initial_tokens)
    num_leaves = 1 << height
    tokens = array("q", np.append(initial_tokens, NO_TOKEN).tobytes())
    next_pos = array("q", range(1, size + 1))
    prev_pos = array("q", range(-1, size))
    tree = array("q", [_EMPTY_LEAF]) * (2 * num_leaves)

    def update_leaf(position: int) -> None:
        pair_key = tokens[position] << 32 | tokens[next_pos[position]]
        node = num_leaves + position
        min_value = ranks.of_pair.get(pair_key, _NO_PAIR) << 32 | position
        while node and tree[node] != min_value:
            tree[node] = min_value
            node, min_value = node >> 1, min(min_value, tree[node ^ 1])

    for position in range(size):
        update_leaf(position)
    while tree[1] < _EMPTY_LEAF:
        left = tree[1] & _LOW_32_MASK
        right = next_pos[left]
        tokens[left], tokens[right] = tree[1] >> 32, NO_TOKEN
        next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
        for position in (right, left, max(prev_pos[left], 0)):
            update_leaf(position)
    return tokens[:size]


def _merge_forest(
    initial_tokens: np.ndarray, lengths: np.ndarray, height: int, ranks: PairRanks
) -> np.ndarray:
    """Apply BPE merges to a batch of pieces, one merge per piece in each vectorized step.

    The trees share one array laid out like a single tree, with roots starting at `len(lengths)`.
    Both ends of every piece link to a shared sentinel position past the end, which holds no token.
    """
    num_pieces = len(lengths)
    sentinel = len(lengths) << height
    starts = np.arange(num_pieces) << height
    valid_positions = concat_ranges(starts, lengths)
    tokens = np.full(sentinel + 1, NO_TOKEN)
    tokens[valid_positions] = initial_tokens
    next_pos = np.arange(1, sentinel + 2)
    prev_pos = np.arange(-1, sentinel)
    next_pos[starts + lengths - 1] = prev_pos[starts] = sentinel

    def compute_leaf_values(positions: np.ndarray) -> np.ndarray:
        return (
            ranks.of_pairs(tokens[positions], tokens[next_pos[positions]]) << 32
            | positions
        )

    tree = np.full(2 * sentinel, _EMPTY_LEAF)
    tree[sentinel + valid_positions] = compute_leaf_values(valid_positions)
    for level in reversed(range(height)):
        children = tree[num_pieces << (level + 1) : num_pieces << (level + 2)]
        tree[num_pieces << level : num_pieces << (level + 1)] = np.minimum(
            children[::2], children[1::2]
        )

    def update_leaves(positions: np.ndarray, min_values: np.ndarray | int) -> None:
        nodes = sentinel + positions
        tree[nodes] = min_values
        for _ in range(height):
            nodes, min_values = nodes >> 1, np.minimum(min_values, tree[nodes ^ 1])
            tree[nodes] = min_values

    roots = np.arange(num_pieces, 2 * num_pieces)
    while len(roots := roots[tree[roots] < _EMPTY_LEAF]):
        left = tree[roots] & _LOW_32_MASK
        right = next_pos[left]
        tokens[left], tokens[right] = tree[roots] >> 32, NO_TOKEN
        next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
        neighbours = prev_pos[left][prev_pos[left] != sentinel]
        update_leaves(right, _EMPTY_LEAF)
        update_leaves(left, compute_leaf_values(left))
        update_leaves(neighbours, compute_leaf_values(neighbours))
    return tokens[valid_positions]
