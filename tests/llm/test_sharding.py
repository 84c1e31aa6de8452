from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import left, lit

from rowfence.llm import queries
from rowfence.llm.sharding import interleave_sources, write_shards
from tests.compare import assert_rows_equal, collect_sorted_rows, count_shuffled_rows
from tests.llm.corpora import documents, make_edge_case_rows, read_sample_rows


def assert_shards_balanced_and_contiguous(sharded_pdf, num_shards):
    slots = [
        sorted(sharded_pdf.slot[sharded_pdf.shard == shard])
        for shard in range(num_shards)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert sum(map(len, slots)) == len(sharded_pdf)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1


@pytest.fixture
def skewed(spark):
    """Return skewed documents: half from one source, the rest from null, small or one-row sources."""
    source_expr = "IF(id < 1500, 0, IF(id < 1700, NULL, IF(id < 2400, id % 7, id)))"
    return spark.range(3001).selectExpr(
        "id AS doc_id", "'x' AS text", f"{source_expr} AS source"
    )


def test_shards_sample_documents_evenly(spark, sample_dir):
    result_df = queries.mixed_shards(spark, sample_dir)
    assert_shards_balanced_and_contiguous(result_df.toPandas(), 16)
    texts = [(doc_id, text.encode()) for doc_id, text in read_sample_rows(sample_dir)]
    expected = [(doc_id, len(text) + 1, crc32(text)) for doc_id, text in texts]
    assert_rows_equal(result_df.select("doc_id", "size", "text_crc32"), expected)


def test_each_shard_preserves_source_distribution(skewed):
    sharded_pdf = interleave_sources(skewed, 7).toPandas().fillna({"source": -1})
    assert_shards_balanced_and_contiguous(sharded_pdf, 7)
    large_sources_pdf = (
        interleave_sources(skewed.where("doc_id < 2400"), 7)
        .toPandas()
        .fillna({"source": -1})
    )
    counts = large_sources_pdf.groupby(["source", "shard"]).size().unstack()
    assert (counts.sub(counts.mean(axis=1), axis=0).abs() <= 2).all(axis=None)
    assert (
        sharded_pdf[sharded_pdf.doc_id >= 2400]
        .groupby("shard")
        .size()
        .between(55, 120)
        .all()
    )


def test_order_depends_only_on_seed(skewed, configure):
    baseline = collect_sorted_rows(interleave_sources(skewed, 4))
    assert baseline != collect_sorted_rows(interleave_sources(skewed, 4, seed=1))
    configure("spark.sql.shuffle.partitions", 3)
    assert baseline == collect_sorted_rows(interleave_sources(skewed.repartition(5), 4))


@pytest.mark.parametrize(
    ("rows", "shards"),
    [(make_edge_case_rows(), 3), (make_edge_case_rows(), 50), ([], 2)],
)
def test_sharding_preserves_edge_case_rows(spark, rows, shards):
    docs_df = documents(spark, rows).withColumn("source", left("text", lit(1)))
    sharded_df = interleave_sources(docs_df, shards)
    assert_shards_balanced_and_contiguous(
        sharded_df.select("shard", "slot").toPandas(), shards
    )
    assert collect_sorted_rows(sharded_df.drop("shard", "slot")) == collect_sorted_rows(
        docs_df.drop("shard")
    )


@pytest.mark.parametrize("shared_id", ["NULL", "7"])
def test_handles_skew_from_duplicate_or_null_ids(spark, shared_id):
    docs_df = spark.range(90_000).selectExpr(
        f"IF(id % 3 = 0, {shared_id}, id) AS doc_id",
        "STRING(id) AS text",
        "'web' AS source",
    )
    sharded_pdf = interleave_sources(docs_df, 4).toPandas()
    assert_shards_balanced_and_contiguous(sharded_pdf, 4)
    assert sorted(sharded_pdf.text.astype(int)) == [*range(90_000)]


def test_distributes_null_ids_across_shards_in_one_shuffle(spark):
    docs_df = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS doc_id", "STRING(id) AS text", "'web' AS source"
    )
    sharded_df = interleave_sources(docs_df, 4)
    assert (
        count_shuffled_rows(sharded_df, "row") == 2 * 3000
    )  # Each row is shuffled with one position record.
    counts = dict(sharded_df.where("doc_id IS NULL").groupBy("shard").count().collect())
    assert counts == pytest.approx(dict.fromkeys(range(4), 250), abs=50)


def test_written_shards_are_in_slot_order(skewed, tmp_path):
    write_shards(interleave_sources(skewed, 2), str(tmp_path / "out"))
    files = sorted((tmp_path / "out" / "shard=1").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == [*range(1500)]
