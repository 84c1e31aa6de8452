import math

import pyarrow as pa
import pytest

from rowfence.llm.importance import (
    ResamplingConfig,
    hash_ngrams,
    filter_resampled,
    resample,
)
from rowfence.llm.queries import read_table
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_text

LABEL_SCHEMA = "doc_id long, quality int"


def test_predicts_held_out_labels(spark, sample_dir):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    resampled_df = resample(docs_df, labels_df.where("doc_id % 2 = 0"))
    holdout_by_quality = resampled_df.join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    ).groupBy("quality")
    kept_counts = dict(holdout_by_quality.agg({"kept": "count_if"}).collect())
    total_counts = dict(holdout_by_quality.count().collect())
    assert kept_counts[1] >= 0.99 * total_counts[1]
    assert kept_counts[0] <= 0.05 * total_counts[0]


def test_samples_documents_in_proportion_to_weight(spark, frame):
    rows = [(doc_id, "plain" if doc_id % 2 else "fine") for doc_id in range(8000)]
    labels_df = frame(
        LABEL_SCHEMA,
        [(doc_id, 1) for doc_id in range(1200) if doc_id % 6 not in (1, 3)],
    )
    config = ResamplingConfig(keep=600, passage_ngrams=1, prior=1e-6)
    resampled_pdf = resample(documents(spark, rows), labels_df, config).toPandas()
    is_high_weight = resampled_pdf.doc_id % 2 == 0
    assert resampled_pdf.log_weight[is_high_weight].tolist() == pytest.approx(
        [math.log(1.5)] * 4000
    )
    assert resampled_pdf.log_weight[~is_high_weight].tolist() == pytest.approx(
        [math.log(0.5)] * 4000
    )
    assert resampled_pdf.kept.sum() == 600
    assert (
        resampled_pdf.gumbel_key[resampled_pdf.kept].min()
        > resampled_pdf.gumbel_key[~resampled_pdf.kept].max()
    )
    assert is_high_weight[resampled_pdf.kept].mean() == pytest.approx(0.74, abs=0.06)


def test_ngrams_do_not_cross_document_boundaries():
    texts = [b"a b,, c", b"", b"d", b"d d d", b" \n"]
    buckets, text_indices = hash_ngrams(pa.array(texts), 20)
    for index, (text, count) in enumerate(zip(texts, [7, 0, 1, 5, 0])):
        text_buckets, _ = hash_ngrams(pa.array([text]), 20)
        assert len(text_buckets) == count and sorted(text_buckets) == sorted(
            buckets[text_indices == index]
        )


def test_keeps_all_non_blank_texts_without_valid_labels(spark, frame):
    docs_df = documents(spark, make_edge_case_rows())
    filtered_df = filter_resampled(
        docs_df, frame(LABEL_SCHEMA, [(None, 1), (1, None), (999, 0), (2, 7)])
    )
    assert_rows_equal(
        filtered_df,
        [row for row in collect_sorted_rows(docs_df) if (row[1] or "").strip()],
    )


def test_resampling_is_independent_of_partitioning(spark, frame):
    # Simulate low-quality documents with uppercase text and exclamation marks.
    texts = enumerate(generate_text(n, 60) for n in range(200))
    rows = [
        (n, text if n % 5 else text.upper().replace(" ", "!! ")) for n, text in texts
    ]
    labels_df = frame(LABEL_SCHEMA, [(n, int(n % 5 > 0)) for n in 2 * list(range(100))])
    docs_df = documents(spark, rows)
    config = ResamplingConfig(max_labels=80)
    resampled_rows = collect_sorted_rows(resample(docs_df, labels_df, config))
    assert resampled_rows == collect_sorted_rows(
        resample(docs_df.repartition(5), labels_df, config)
    )
    assert {row[0] for row in resampled_rows if not row[-1]} == set(range(0, 200, 5))


def test_handles_empty_corpus(spark, frame):
    assert_rows_equal(resample(documents(spark, []), frame(LABEL_SCHEMA, [])), [])
