import math
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, sha2, unhex

from rowfence.llm import expected_sql, queries
from rowfence.llm.bloom import build_duplicate_filter_udf
from rowfence.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from rowfence.llm.workers import ship_library
from tests.compare import assert_rows_equal
from tests.llm.corpora import documents, make_edge_case_rows, run_sql

ROWS = [
    *make_edge_case_rows(),
    *[
        (40, "ab"),
        (41, "a\tb "),
        (42, " a\nb"),
        (None, "a  b"),
        (43, "a\u00a0b"),
        (44, "A b"),
    ],
    *[(100 + i, "hot text") for i in range(300)],
]


def test_sample_documents_match_reference_sql(spark, sample_dir):
    expected = run_sql(expected_sql.EXACT_COPIES, sample_dir)
    assert_rows_equal(queries.exact_copies(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("rows", "filter_bytes"), [(ROWS, 1 << 20), (ROWS, 8), ([], 1 << 20)]
)
def test_deduplicates_edge_cases_with_large_or_saturated_bloom_filter(
    spark, rows, filter_bytes
):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((doc_id, text))
    expected_marked, expected_deduped = [], []
    for normalized_text, duplicates in groups.items():
        duplicates.sort(
            key=lambda row: (-len(row[1] or ""), math.inf if row[0] is None else row[0])
        )
        expected_deduped.append((*duplicates[0], "mine"))
        digest = sha256(normalized_text.encode()).hexdigest()
        for rank, (doc_id, _) in enumerate(duplicates):
            expected_marked.append(
                (doc_id, duplicates[0][0], len(duplicates), rank == 0, digest)
            )
    docs_df = documents(spark, rows)
    assert_rows_equal(mark_exact_duplicates(docs_df, filter_bytes), expected_marked)
    assert_rows_equal(
        drop_exact_duplicates(docs_df, filter_bytes).select("doc_id", "text", "digest"),
        expected_deduped,
    )


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(spark):
    ship_library(spark)
    value = expr("IF(id % 100 = 0, id % 150000, id)")
    digests_df = spark.range(300_000).select(
        "id", unhex(sha2(F.hex(value), 256)).alias("digest")
    )
    candidates_df = digests_df.filter(
        build_duplicate_filter_udf(digests_df, 300_000)("digest")
    )
    assert candidates_df.filter("id % 100 = 0").count() == 3000
    assert candidates_df.filter("id % 100 > 0").count() < 300
