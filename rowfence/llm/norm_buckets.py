"""Top-k maximum inner product search over one block of vectors, using norm-bucketed retrieval.

Vectors are bucketed by norm and scanned in descending norm order. If a query's k-th best score is
t, a vector can only enter its top k if their cosine similarity reaches the local threshold
t / (|query| * largest norm in the bucket). The bucket is skipped when the threshold exceeds 1. A
high threshold bounds each coordinate of the unit vector, while a low one still imposes a minimum
norm. The remaining candidates are scored exactly (Teflioudi et al., "LEMP: fast retrieval of large
entries in a matrix product", 2015).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1
TOLERANCE = (
    1e-6  # Widens every pruning bound by more than the floating-point rounding error.
)

_BUCKET_ROWS = 512
_QUERY_BATCH_SIZE = 1024
_MIN_BUCKET_NORM_RATIO = 0.9
_COORDINATE_PRUNING_THRESHOLD = 0.8
_FOCUS_COORDINATES = 5
_EXACT_FLOAT_LIMIT = 2.0**52


@dataclass(frozen=True)
class Vectors:
    """A batch of integer vectors, one per row, with their ids and L2 norms (`lengths`)."""

    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, dimensions: int) -> Vectors:
        """Build a batch from the `vec_id` and `vector` columns, zero-padding shorter vectors."""
        list_array = rows["vector"].combine_chunks()
        values = np.zeros((len(rows), dimensions), np.int64)
        values[
            np.arange(dimensions) < list_array.value_lengths().to_numpy()[:, None]
        ] = list_array.flatten()
        return cls(rows["vec_id"].to_numpy(), values, np.linalg.norm(values, axis=1))

    def __getitem__(self, rows: np.ndarray | slice) -> Vectors:
        return Vectors(self.ids[rows], self.values[rows], self.lengths[rows])

    def directions(self) -> np.ndarray:
        return self.values / np.maximum(self.lengths, 1)[:, None]


def find_top_k_products(
    queries: Vectors, min_scores: np.ndarray, block: Vectors, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the top k matches per query as batches of (query ids, vector ids, scores).

    Self-matches and matches below the query's minimum score are excluded.
    """
    buckets = list(_bucket_by_norm(block))
    for start in range(0, len(min_scores), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        tracker = _TopKTracker(queries[batch], min_scores[batch].copy(), k)
        for bucket in buckets:
            for query_indices, is_candidate in find_candidates(
                tracker.queries, tracker.floors, bucket
            ):
                tracker.verify(query_indices, bucket, is_candidate)
        yield tracker.queries.ids[tracker.askers], tracker.ids, tracker.scores


def find_candidates(
    queries: Vectors, min_scores: np.ndarray, bucket: Vectors
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield query indices with a mask of the vectors that may reach each query's minimum score."""
    min_norms = min_scores / np.maximum(queries.lengths, 1) * (1 - TOLERANCE)
    min_cosines = min_norms / max(bucket.lengths[0], 1)
    norm_query_indices = np.flatnonzero(min_cosines < _COORDINATE_PRUNING_THRESHOLD)
    yield norm_query_indices, bucket.lengths >= min_norms[norm_query_indices, None]
    coord_query_indices = np.flatnonzero(
        (min_cosines >= _COORDINATE_PRUNING_THRESHOLD) & (min_cosines <= 1)
    )
    if len(coord_query_indices):
        is_candidate = _prune_by_coordinates(
            queries[coord_query_indices], min_cosines[coord_query_indices], bucket
        )
        yield coord_query_indices, is_candidate


def _prune_by_coordinates(
    queries: Vectors, min_cosines: np.ndarray, bucket: Vectors
) -> np.ndarray:
    """Return a mask of the vectors within bounds on each query's largest-magnitude coordinates.

    The angle between two vectors is at least the difference between their angles to any axis.
    """
    query_directions = queries.directions()
    bucket_directions = bucket.directions().T
    max_angles = np.arccos(min_cosines) + TOLERANCE
    is_candidate = np.ones((len(query_directions), len(bucket.ids)), bool)
    for axes in np.argsort(-np.abs(query_directions), axis=1)[:, :_FOCUS_COORDINATES].T:
        angles = np.arccos(
            np.clip(query_directions[np.arange(len(query_directions)), axes], -1, 1)
        )
        lower = np.cos(np.minimum(angles + max_angles, np.pi)) - TOLERANCE
        upper = np.cos(np.maximum(angles - max_angles, 0)) + TOLERANCE
        is_candidate &= (bucket_directions[axes] >= lower[:, None]) & (
            bucket_directions[axes] <= upper[:, None]
        )
    return is_candidate


def _bucket_by_norm(block: Vectors) -> Iterator[Vectors]:
    remaining = block[np.argsort(-block.lengths)]
    while len(remaining.ids):
        min_norm = _MIN_BUCKET_NORM_RATIO * remaining.lengths[0]
        size = np.count_nonzero(remaining.lengths[:_BUCKET_ROWS] >= min_norm)
        yield remaining[:size]
        remaining = remaining[size:]


class _TopKTracker:
    """Tracks each query's top k in flat arrays, plus the score and id a candidate must beat."""

    def __init__(self, queries: Vectors, min_scores: np.ndarray, k: int):
        self.queries = queries
        self.floors = min_scores
        self._k = k
        self._last_ids = np.full(len(min_scores), HIGHEST)
        self.askers = self.ids = self.scores = np.zeros(0, np.int64)

    def verify(
        self, query_indices: np.ndarray, bucket: Vectors, is_candidate: np.ndarray
    ) -> None:
        rows, columns = (np.flatnonzero(is_candidate.any(axis=axis)) for axis in (1, 0))
        query_indices = query_indices[rows]
        bucket = bucket[columns]
        scores = _compute_inner_products(self.queries[query_indices], bucket)
        meets_threshold = (scores >= self.floors[query_indices, None]) & is_candidate[
            rows
        ][:, columns]
        rows, columns = np.nonzero(meets_threshold)
        match_query_indices = query_indices[rows]
        ids = bucket.ids[columns]
        scores = scores[rows, columns]
        is_eligible = (scores > self.floors[match_query_indices]) | (
            ids <= self._last_ids[match_query_indices]
        )
        is_eligible &= ids != self.queries.ids[match_query_indices]
        if is_eligible.any():
            self._admit(
                match_query_indices[is_eligible], ids[is_eligible], scores[is_eligible]
            )

    def _admit(self, *candidates: np.ndarray) -> None:
        query_indices, ids, scores = map(
            np.append, (self.askers, self.ids, self.scores), candidates
        )
        order = np.lexsort((ids, ~scores, query_indices))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_indices[order], query_indices[order]
        )
        top_k = order[ranks < self._k]
        kth = order[ranks == self._k - 1]
        self.askers, self.ids, self.scores = (
            query_indices[top_k],
            ids[top_k],
            scores[top_k],
        )
        self.floors[query_indices[kth]], self._last_ids[query_indices[kth]] = (
            scores[kth],
            ids[kth],
        )


def _compute_inner_products(left: Vectors, right: Vectors) -> np.ndarray:
    """Compute exact pairwise inner products, clamped to the int64 range."""
    if left.lengths.max(initial=0) * right.lengths.max(initial=0) < _EXACT_FLOAT_LIMIT:
        return (
            left.values.astype(np.float64) @ right.values.T.astype(np.float64)
        ).astype(np.int64)
    exact_products = left.values.astype(object) @ right.values.T.astype(object)
    return np.clip(exact_products, LOWEST, HIGHEST).astype(np.int64)
