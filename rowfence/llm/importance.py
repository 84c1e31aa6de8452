"""Select high-quality documents by importance resampling.

Two bag-of-n-grams models are fitted over hashed unigrams and bigrams, one on the target text
(documents labelled good) and one on the whole raw corpus. A document's weight is its likelihood
ratio under the two models. Adding Gumbel noise to the log weights and taking the top k samples k
documents without replacement in proportion to their weights (Xie, Santurkar, Ma and Liang, "Data
selection for language models via importance resampling", 2023).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    lit,
    xxhash64,
)

from rowfence.llm.arrays import (
    flatten_binary,
    run_start_mask,
    iter_bounded_slices,
    iter_text_slices,
)
from rowfence.llm.hashing import avalanche, xxh64
from rowfence.llm.rows import filter_kept_documents, row_key, text_bytes
from rowfence.llm.workers import ship_library
from rowfence.operators.materialize import checkpointed, written
from rowfence.operators.ranking import running_totals

_SPACE, _WORD, _SYMBOL = range(3)
_BYTE_KINDS = bytes(
    (
        _SPACE
        if byte.isspace()
        else _WORD if byte.isalnum() or not byte.isascii() else _SYMBOL
    )
    for byte in (bytes([value]) for value in range(256))
)
_REPEATED_TOKEN = 1
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class ResamplingConfig:
    """Configuration for importance resampling.

    keep: number of documents to sample. Defaults to the number at or above the weight threshold
        that best separates good labels from bad ones.
    max_labels: maximum labelled rows, sampled by hash, used to fit the target model and threshold.
    cost_of_loss: cost of dropping a good document relative to keeping a bad one, for the threshold.
    bucket_bits: n-grams are hashed into 2 ** `bucket_bits` buckets.
    prior: pseudo-count that smooths the target model towards the raw one where data is sparse.
    passage_ngrams: each document is scored as an average passage of this many n-grams, which
        normalizes for document length.
    """

    keep: int | None = None
    max_labels: int = 200_000
    cost_of_loss: float = 10.0
    bucket_bits: int = 14
    prior: float = 10.0
    passage_ngrams: int = 256
    seed: int = 0


def resample(
    documents: DataFrame,
    labels: DataFrame,
    config: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Return (doc_id, log_weight, gumbel_key, rank, kept) for every row of `documents`.

    `labels` has `doc_id` and `quality` (1 for good, 0 for bad). Other values are ignored, and
    conflicting labels resolve to bad. If either class is missing, no threshold can be fitted, so
    by default every document with a weight is kept.

    Null, empty or blank texts have no weight and are never kept. The noise is derived from the ID,
    text and seed, so sampling is deterministic; duplicate rows tie and get consecutive ranks. Other
    columns are ignored; empty input returns no rows.
    """
    return _sample_gumbel_top_k(documents, labels, config).drop("row_key")


def filter_resampled(
    documents: DataFrame,
    labels: DataFrame,
    config: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Return the original rows that `resample` keeps."""
    return filter_kept_documents(
        documents, _sample_gumbel_top_k(documents, labels, config)
    )


def hash_ngrams(texts: pa.Array, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and source text index of every unigram and bigram.

    A token is a case-sensitive run of alphanumerics or of symbols. A token that repeats the
    previous one is replaced by a sentinel, so repetition is detected regardless of the word.
    """
    data, offsets = flatten_binary(texts)
    byte_kinds = np.frombuffer(data.tobytes().translate(_BYTE_KINDS), np.uint8)
    is_boundary = np.append(run_start_mask(byte_kinds), True)
    is_boundary[offsets] = True
    is_token = byte_kinds != _SPACE
    starts = np.flatnonzero(is_boundary[:-1] & is_token)
    hashes = xxh64(
        data, starts, np.flatnonzero(is_boundary[1:] & is_token) + 1 - starts
    )
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    is_same_text = text_indices[1:] == text_indices[:-1]
    hashes[1:][is_same_text & (hashes[1:] == hashes[:-1])] = _REPEATED_TOKEN
    bigrams = avalanche(3 * hashes[:-1] + hashes[1:])[is_same_text]
    buckets = np.concatenate((hashes, bigrams)) >> (64 - bucket_bits)
    return buckets.view(np.int64), np.concatenate(
        (text_indices, text_indices[1:][is_same_text])
    )


def _sample_gumbel_top_k(
    documents: DataFrame, labels: DataFrame, config: ResamplingConfig
) -> DataFrame:
    ship_library(documents.sparkSession)
    rows = documents.select("doc_id", row_key(), text_bytes().alias("text"))
    rows = rows.join(broadcast(_sample_labels(labels, config)), "doc_id", "left")
    log_weight = _fit_log_weight(rows, config).alias("log_weight")
    weighted_docs, _ = written(rows.select("doc_id", "row_key", "is_good", log_weight))
    keep_count = (
        _estimate_keep_count(weighted_docs, config)
        if config.keep is None
        else config.keep
    )

    uniform = (
        f"(shiftrightunsigned(xxhash64({config.seed}, row_key), 12) + 0.5D) / {1 << 52}"
    )
    keyed = weighted_docs.withColumn(
        "gumbel_key", expr(f"log_weight - ln(-ln({uniform}))")
    )
    ranked = running_totals(
        keyed.drop("is_good"), [desc("gumbel_key"), "row_key"], rank="1"
    )
    return ranked.withColumn(
        "kept", expr(f"rank <= {keep_count} AND log_weight IS NOT NULL")
    )


def _sample_labels(labels: DataFrame, config: ResamplingConfig) -> DataFrame:
    """Return (doc_id, is_good) for a deterministic sample of at most `max_labels` IDs."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        expr("every(quality = 1) AS is_good")
    )
    ordered_labels = doc_labels.orderBy(xxhash64(lit(config.seed), "doc_id"), "doc_id")
    return checkpointed(ordered_labels.limit(config.max_labels))[0]


def _fit_log_weight(rows: DataFrame, config: ResamplingConfig) -> Column:
    """Fit both models in one pass over `rows` and return a log importance weight column."""
    partial_counts = rows.selectExpr(
        "text", "is_good <=> true AS is_target"
    ).mapInArrow(
        partial(_count_ngrams, config.bucket_bits), "bucket long, raw long, target long"
    )
    bucket_counts = partial_counts.groupBy("bucket").sum("raw", "target").toArrow()
    bucket, raw, target = (column.to_numpy() for column in bucket_counts.columns)
    expected = raw * (target.sum() / max(raw.sum(), 1))
    log_ratios = np.zeros(1 << config.bucket_bits)
    log_ratios[bucket] = np.log((target + config.prior) / (expected + config.prior))
    log_ratios_bc = rows.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_log_weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches, _SLICE_BYTES):
            buckets, text_indices = hash_ngrams(texts, config.bucket_bits)
            totals = np.bincount(text_indices, log_ratios_bc.value[buckets], len(texts))
            counts = np.bincount(text_indices, minlength=len(texts))
            means = totals / np.maximum(counts, 1)
            yield pa.array(config.passage_ngrams * means, mask=counts == 0)

    return arrow_udf(compute_log_weights, "double")("text")


def _count_ngrams(
    bucket_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros((2, 1 << bucket_bits), np.int64)
    for batch in batches:
        is_target = batch["is_target"].to_numpy(zero_copy_only=False)
        for row_slice in iter_bounded_slices(
            flatten_binary(batch["text"])[1], _SLICE_BYTES
        ):
            buckets, text_indices = hash_ngrams(batch["text"][row_slice], bucket_bits)
            raw += np.bincount(buckets, minlength=len(raw))
            target += np.bincount(
                buckets[is_target[row_slice][text_indices]], minlength=len(raw)
            )
    nonzero = np.flatnonzero(raw)
    yield pa.record_batch(
        {"bucket": nonzero, "raw": raw[nonzero], "target": target[nonzero]}
    )


def _estimate_keep_count(weighted_docs: DataFrame, config: ResamplingConfig) -> int:
    """Count documents at or above the log weight threshold that minimizes misclassification cost.

    Log weights are grouped into unit-width bins. There are few bins, since a log ratio is bounded
    by the log of the corpus size. Among tied thresholds, the one nearest their midpoint is chosen.
    """
    binned = weighted_docs.filter("log_weight IS NOT NULL").groupBy(floor("log_weight"))
    histogram = binned.agg(count("*"), count_if("is_good"), count_if(~col("is_good")))
    bins, doc_counts, good, bad = (
        np.array(sorted(histogram.collect()), np.int64).reshape(-1, 4).T
    )
    if not (good.any() and bad.any()):
        return int(doc_counts.sum())
    drop_costs = config.cost_of_loss * good - bad
    costs = np.cumsum(drop_costs) - drop_costs
    best_indices = np.flatnonzero(costs == costs.min())
    midpoint = (bins[max(best_indices[0] - 1, 0)] + bins[best_indices[-1]]) / 2
    return int(doc_counts[best_indices[bins[best_indices] >= midpoint][0] :].sum())
