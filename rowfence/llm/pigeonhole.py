"""Hamming-distance self-join of 64-bit fingerprints, using the generalised pigeonhole principle.

Split the bits into m partitions and assign each a threshold of at least -1. If the thresholds sum
to distance - m + 1, two fingerprints within that distance are within the threshold in at least one
partition (Qin et al., "GPH: similarity search in Hamming space", 2018). Any such allocation finds
every match, so each fingerprint uses the one with the lowest estimated cost. Correlated bits share
a partition, which skews its values towards very common or very rare; the thresholds exploit both.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import batched, combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowfence.llm.arrays import lengths_to_offsets, concat_ranges, iter_bounded_slices
from rowfence.operators.components import connected_components
from rowfence.operators.joins import Lookup, join_lookup
from rowfence.operators.materialize import written
from rowfence.session import shuffle_partitions

BITS = 64
TILE_ROWS = 2048

_FIELD_BITS = 16
_CANDIDATES_PER_PROBE = (
    200  # A probe costs a shuffled row; a candidate costs one local popcount.
)
_ROWS_AT_ONCE = 1 << 18
_FINGERPRINTS_PER_TASK = 1 << 14
_IS_CROWDED = "least(entry_slices, probe_slices) > 4"


def find_spanning_edges(
    fingerprints: DataFrame,
    distance: int,
    num_partitions: int | None = None,
    tile: int = TILE_ROWS,
) -> DataFrame:
    """Return (source, target) edges with the same connectivity as all pairs within `distance`.

    `fingerprints` must have distinct `fingerprint` values and should be cheap to rescan. Each task
    returns a spanning forest of its verified pairs, so a dense cluster produces few edges. A bucket
    with more than `tile` entries or probes is split into tiles, all of which are verified. In
    heavily skewed buckets, each slice is first compared with itself. This connects most of a large
    cluster of near duplicates, so the remaining pairs within that component can be skipped.
    """
    if (
        not 0 <= distance < BITS
        or num_partitions is not None
        and not 2 <= num_partitions <= BITS
    ):
        raise ValueError(
            f"The distance must be below {BITS}, and the partitions two at least."
        )
    spark = fingerprints.sparkSession
    index = PigeonholeIndex.fit(fingerprints, distance, num_partitions)
    broadcast_index = spark.sparkContext.broadcast(index)

    def generate_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from broadcast_index.value.signatures(batch["fingerprint"].to_numpy())

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        return tiles.mapInArrow(
            partial(_verify_candidates, distance), "source long, target long"
        )

    # Each 8-byte fingerprint expands to dozens of probes, so file-size splits give too few tasks.
    num_tasks = index.count // _FINGERPRINTS_PER_TASK + 1
    repartitioned = fingerprints.repartition(
        min(num_tasks, shuffle_partitions(spark)), "fingerprint"
    )
    rows = repartitioned.mapInArrow(
        generate_signatures, "bucket long, fingerprint long, is_probe boolean"
    )
    slices = _slices(rows, tile)
    if not slices.figures["crowded"]:
        return verify_tiles(_tiles(rows, slices))
    skewed_entries = slices.join(rows.filter("NOT is_probe"), "bucket").filter(
        _IS_CROWDED
    )
    intra_slice_edges, _ = written(verify_tiles(_tiles_within_slices(skewed_entries)))
    rows = _skip_connected_pairs(
        rows, skewed_entries, connected_components(intra_slice_edges)
    )
    return intra_slice_edges.union(verify_tiles(_tiles(rows, _slices(rows, tile))))


@dataclass(frozen=True)
class PigeonholeIndex:
    """The bit positions of each partition, with statistics for estimating candidate counts.

    Each partition is split into fields of up to 16 bits. `nearby[p][f][d, v]` is the fraction of
    fingerprints whose field f of partition p is at Hamming distance exactly d from the value v.
    """

    distance: int
    count: int
    partitions: list[list[int]]
    nearby: list[list[np.ndarray]]

    @classmethod
    def fit(
        cls, fingerprints: DataFrame, distance: int, num_partitions: int | None
    ) -> PigeonholeIndex:
        """Build the index in two passes over the fingerprints, each collecting fixed-size counts."""
        cooccurrence = _sum_batch_counts(
            fingerprints, _count_bit_pairs, (BITS + 1) ** 2
        ).reshape(BITS + 1, -1)
        count = int(cooccurrence[BITS, BITS])
        partitions = group_bits(
            cooccurrence, num_partitions or _choose_partition_count(count, distance)
        )
        fields = [field for bits in partitions for field in batched(bits, _FIELD_BITS)]
        counts = _sum_batch_counts(
            fingerprints,
            partial(_count_field_values, fields),
            len(fields) << _FIELD_BITS,
        )
        frequencies = dict(zip(fields, counts.reshape(len(fields), -1) / max(count, 1)))
        distance_tables = [
            [
                _compute_distance_distribution(frequencies[f][: 1 << len(f)], distance)
                for f in batched(bits, _FIELD_BITS)
            ]
            for bits in partitions
        ]
        return cls(distance, count, partitions, distance_tables)

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate the cost for each partition, threshold (starting at -1) and fingerprint."""
        costs = np.zeros((len(self.partitions), self.distance + 2, len(fingerprints)))
        for cost, bits, tables in zip(costs, self.partitions, self.nearby):
            probs = np.zeros_like(cost[1:])
            probs[0] = 1
            for field, table in zip(batched(bits, _FIELD_BITS), tables):
                field_probs = table[:, _extract_bits(fingerprints, field)]
                probs = np.array(
                    [
                        (probs[d::-1] * field_probs[: d + 1]).sum(0)
                        for d in range(len(field_probs))
                    ]
                )
            probe_counts = np.array(
                [[comb(len(bits), d)] for d in range(len(probs))], np.float64
            )
            cost[1:] = np.cumsum(
                self.count * probs + _CANDIDATES_PER_PROBE * probe_counts, axis=0
            )
        return costs

    def signatures(self, fingerprints: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield an index entry per partition and a probe for every bucket within the threshold."""
        thresholds = allocate_thresholds(self.costs(fingerprints))
        for partition_id, bits in enumerate(self.partitions):
            buckets = partition_id << 32 | _extract_bits(fingerprints, bits)
            yield _build_signature_batch(buckets, fingerprints, is_probe=False)
            for num_flips in range(
                min(thresholds[partition_id].max(initial=-1), len(bits)) + 1
            ):
                masks = _build_flip_masks(len(bits), num_flips)
                query_idx = np.flatnonzero(thresholds[partition_id] >= num_flips)
                for chunk in np.array_split(
                    query_idx, 1 + len(query_idx) * len(masks) // _ROWS_AT_ONCE
                ):
                    probe_buckets = (buckets[chunk, None] ^ masks).ravel()
                    yield _build_signature_batch(
                        probe_buckets, fingerprints[chunk].repeat(len(masks)), True
                    )


def group_bits(cooccurrence: np.ndarray, num_partitions: int) -> list[list[int]]:
    """Group bits into partitions of near-equal size, greedily adding the most correlated bit.

    `cooccurrence[i, j]` counts the fingerprints with bits i and j both set. The last row and column
    represent an extra bit that is always set.
    """
    joint_probs = cooccurrence / max(cooccurrence[BITS, BITS], 1)
    covariance = (joint_probs - np.outer(joint_probs[BITS], joint_probs[BITS]))[
        :BITS, :BITS
    ]
    stddev = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    correlation = np.abs(covariance) / np.outer(stddev, stddev) * (1 - np.eye(BITS))
    remaining, partitions = list(range(BITS)), []
    for size in map(len, np.array_split(remaining, num_partitions)):
        bits = [
            remaining.pop(
                correlation[np.ix_(remaining, remaining)].max(axis=0).argmax()
            )
        ]
        while len(bits) < size:
            bits.append(
                remaining.pop(correlation[np.ix_(bits, remaining)].sum(axis=0).argmax())
            )
        partitions.append(bits)
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost thresholds per partition and fingerprint by dynamic programming.

    A threshold t consumes t + 1 units, and the units across all partitions must total distance + 1.
    """
    num_partitions, num_thresholds, count = costs.shape
    min_costs, choices = costs[0], np.zeros(costs.shape, np.int64)
    choices[0] = np.arange(num_thresholds)[:, None]
    for partition_id in range(1, num_partitions):
        candidate_costs = [
            costs[partition_id, : units + 1] + min_costs[units::-1]
            for units in range(num_thresholds)
        ]
        min_costs = np.array([cost.min(axis=0) for cost in candidate_costs])
        choices[partition_id] = [cost.argmin(axis=0) for cost in candidate_costs]
    units = np.zeros((num_partitions, count), np.int64)
    remaining = np.full(count, num_thresholds - 1)
    for partition_id in reversed(range(num_partitions)):
        units[partition_id] = choices[partition_id, remaining, np.arange(count)]
        remaining -= units[partition_id]
    return units - 1


def _choose_partition_count(count: int, distance: int) -> int:
    """Return the number of bit partitions with the lowest estimated cost.

    Wider partitions need more probes but produce fewer candidates, so they suit larger corpora.
    """

    def estimate_cost(num_partitions: int) -> float:
        width = BITS // num_partitions
        allocations = np.array_split(range(distance + 1), num_partitions)
        num_probes = sum(
            comb(width, num_flips)
            for units in allocations
            for num_flips in range(len(units))
        )
        return num_probes * (_CANDIDATES_PER_PROBE + count / 2**width)

    return min(range(2, max(distance, 2) + 1), key=estimate_cost)


def _sum_batch_counts(
    fingerprints: DataFrame, count: Callable[..., np.ndarray], size: int
) -> np.ndarray:
    """Apply `count` to each batch of fingerprints and sum the resulting arrays of length `size`."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += count(batch["fingerprint"].to_numpy())
        yield pa.record_batch({"cell": np.flatnonzero(total), "n": total[total > 0]})

    sparse_counts = (
        fingerprints.mapInArrow(sum_partition, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    dense_counts = np.zeros(size, np.int64)
    dense_counts[sparse_counts[0].to_numpy()] = sparse_counts[1].to_numpy()
    return dense_counts


def _count_bit_pairs(fingerprints: np.ndarray) -> np.ndarray:
    bits = np.ones((len(fingerprints), BITS + 1))
    bits[:, :BITS] = fingerprints[:, None] >> np.arange(BITS) & 1
    return (bits.T @ bits).astype(np.int64).ravel()


def _count_field_values(
    fields: list[tuple[int, ...]], fingerprints: np.ndarray
) -> np.ndarray:
    field_values = (_extract_bits(fingerprints, field) for field in fields)
    return np.concatenate(
        [np.bincount(values, minlength=1 << _FIELD_BITS) for values in field_values]
    )


def _compute_distance_distribution(
    frequencies: np.ndarray, distance: int
) -> np.ndarray:
    """Compute the total frequency at each Hamming distance from each value, one bit at a time."""
    table = np.zeros((distance + 1, len(frequencies)), np.float32)
    table[0] = frequencies
    for bit in range(len(frequencies).bit_length() - 1):
        table[1:] += table[:-1, np.arange(len(frequencies)) ^ 1 << bit]
    return table


def _extract_bits(fingerprints: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    return sum(
        (fingerprints >> bit & 1) << position for position, bit in enumerate(bits)
    )


@cache
def _build_flip_masks(width: int, num_flips: int) -> np.ndarray:
    return np.array(
        [
            sum(1 << bit for bit in bits)
            for bits in combinations(range(width), num_flips)
        ]
    )


def _build_signature_batch(
    buckets: np.ndarray, fingerprints: np.ndarray, is_probe: bool
) -> pa.RecordBatch:
    probe_flags = np.full(len(buckets), is_probe)
    return pa.record_batch(
        {"bucket": buckets, "fingerprint": fingerprints, "is_probe": probe_flags}
    )


def _slices(rows: DataFrame, tile: int) -> Lookup:
    """Return the entry and probe slice counts for buckets that are too large for one tile."""
    slice_counts = rows.groupBy("bucket").agg(
        expr(f"ceil(count_if(NOT is_probe) / {tile}) AS entry_slices"),
        expr(f"ceil(count_if(is_probe) / {tile}) AS probe_slices"),
    )
    oversized_buckets = slice_counts.filter("entry_slices * probe_slices > 1")
    return Lookup.of(oversized_buckets, crowded=f"count_if({_IS_CROWDED})")


def _tiles_within_slices(entries: DataFrame) -> DataFrame:
    """Build tiles that compare each slice of entries with itself.

    The hash is salted with the bucket, so that one bucket's slices connect those of another.
    """
    slices = entries.groupBy(
        "bucket", expr("pmod(xxhash64(bucket, fingerprint), entry_slices)")
    )
    slice_entries = slices.agg(expr("collect_list(fingerprint) AS entries"))
    return slice_entries.selectExpr("entries", "entries AS probes")


def _skip_connected_pairs(
    rows: DataFrame, skewed_entries: DataFrame, components: DataFrame
) -> DataFrame:
    """Prune candidate pairs within the largest component of each skewed bucket.

    That component's probes move to `~bucket`, which holds only the entries outside the component.
    """
    labels = Lookup.of(components.withColumnRenamed("node", "fingerprint"))
    component_sizes = (
        labels.join(skewed_entries, "fingerprint")
        .groupBy("bucket", "component")
        .count()
    )
    largest = component_sizes.groupBy("bucket").agg(
        expr("max_by(component, count) AS largest")
    )
    labelled = join_lookup(
        labels.join(rows, "fingerprint", "left"), largest, "bucket", "left"
    )
    buckets_sql = """
        CASE WHEN component = largest THEN array(IF(is_probe, ~bucket, bucket))
             WHEN largest IS NULL OR is_probe THEN array(bucket)
             ELSE array(bucket, ~bucket) END"""
    return labelled.selectExpr(
        f"explode({buckets_sql}) AS bucket", "fingerprint", "is_probe"
    )


def _tiles(rows: DataFrame, slices: Lookup) -> DataFrame:
    """Build (entries, probes) tiles that cover each candidate pair of a bucket exactly once.

    The tiles are sorted so that a retried task builds the same spanning forest.
    """
    own_slices_sql = "coalesce(IF(is_probe, probe_slices, entry_slices), 1)"
    other_slices_sql = "coalesce(IF(is_probe, entry_slices, probe_slices), 1)"
    salted = slices.join(rows, "bucket", "left").selectExpr(
        "*",
        f"pmod(xxhash64(fingerprint), {own_slices_sql}) own",
        f"explode(sequence(0, {other_slices_sql} - 1)) other",
    )
    tile_id = expr("IF(is_probe, (other << 32) + own, (own << 32) + other) AS place")
    # Shuffle before aggregating: most partial lists would hold one value and be larger than a row.
    repartitioned = salted.select(
        "bucket", tile_id, "fingerprint", "is_probe"
    ).repartition("bucket", "place")
    tiles = repartitioned.groupBy("bucket", "place").agg(
        expr("collect_list(IF(is_probe, NULL, fingerprint)) AS entries"),
        expr("collect_list(IF(is_probe, fingerprint, NULL)) AS probes"),
    )
    non_empty_tiles = tiles.filter("size(entries) > 0 AND size(probes) > 0")
    return non_empty_tiles.sortWithinPartitions("bucket", "place").select(
        "entries", "probes"
    )


def _verify_candidates(
    distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each probe with its tile's entries and yield a spanning forest of the matches."""
    for tiles in batches:
        entries, probes = (
            tiles[side].flatten().to_numpy() for side in ("entries", "probes")
        )
        entry_counts, probe_counts = (
            tiles[side].value_lengths().to_numpy() for side in ("entries", "probes")
        )
        entry_starts = lengths_to_offsets(entry_counts)[:-1].repeat(probe_counts)
        pair_counts = entry_counts.repeat(probe_counts)
        nodes, node_ids = np.unique(
            np.concatenate((entries, probes)), return_inverse=True
        )
        roots = np.arange(len(nodes))
        for chunk in iter_bounded_slices(
            lengths_to_offsets(pair_counts), _ROWS_AT_ONCE
        ):
            entry_idx = concat_ranges(entry_starts[chunk], pair_counts[chunk])
            probe_idx = np.arange(chunk.start, chunk.stop).repeat(pair_counts[chunk])
            matches = np.flatnonzero(
                _popcount(entries[entry_idx] ^ probes[probe_idx]) <= distance
            )
            _union_roots(
                roots,
                node_ids[entry_idx[matches]],
                node_ids[len(entries) + probe_idx[matches]],
            )
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {"source": nodes[non_roots], "target": nodes[roots[non_roots]]}
        )


def _popcount(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each pair in place, using union-find with full path compression."""
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
