"""Predefined corpus queries. Each takes a session and a directory of `<name>.parquet` tables.

Each query runs an operator on a full table and summarises texts, ids and files as sizes and digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    crc32,
    expr,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from rowfence.llm.byte_bpe import ByteBpe
from rowfence.llm.exact_dedup import mark_exact_duplicates
from rowfence.llm.importance import resample
from rowfence.llm.packing import split_into_pieces, pack_pieces
from rowfence.llm.rows import text_bytes
from rowfence.llm.sharding import interleave_sources
from rowfence.llm.simhash import find_near_duplicates
from rowfence.llm.suffix_dedup import find_repeated_passages
from rowfence.llm.token_shards import TokenShards
from rowfence.llm.tokenizing import Vocabulary, token_count, get_tokenizer_path
from rowfence.llm.top_k import quantize_embeddings, top_inner_products
from rowfence.llm.url_filter import classify_urls
from rowfence.session import new_scratch_dir

SEQUENCE_TOKENS = 2048
SHARDS = 16
URL_RULES = """
    VALUES ('com', '/', 'allow'),
           ('example.com', '/en/', 'block'),
           ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'),
           ('net', '/fr/', 'block') AS rules (host, path, verdict)
"""


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def packing_vocabulary() -> Vocabulary:
    return Vocabulary(
        get_tokenizer_path("word_bpe_49k.json"), end_id=0, splits_words=True
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict and matching rule for each page's URL. Unmatched URLs are allowed."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, spark.sql(URL_RULES)).drop("url")


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether it was sampled.

    The documents labelled as good define the target distribution.
    """
    return resample(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as wavelet matrices and read back each document's offset and checksum."""
    vocabulary = Vocabulary(
        get_tokenizer_path("byte_bpe_50k.json"), end_id=2, splits_words=True
    )
    documents = read_table(spark, data_dir, "documents")
    shards = TokenShards.write(documents, new_scratch_dir(spark, "tokens"), vocabulary)
    return shards.documents().select(
        "doc_id",
        "start",
        token_count("ids").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def mixed_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, with shards of equal row count stratified by source."""
    return interleave_sources(read_table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id",
        (octet_length(text_bytes()).cast("long") + 1).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each document, which copy of its text is retained and the number of copies."""
    return mark_exact_duplicates(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its cluster."""
    clusters = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packed sequence and offset of each document, or of each piece if it is split."""
    documents = read_table(spark, data_dir, "documents")
    pieces = split_into_pieces(documents, packing_vocabulary(), SEQUENCE_TOKENS)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product of each embedding with an id divisible by 20."""
    vectors = quantize_embeddings(read_table(spark, data_dir, "embeddings"), scale=64)
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its ids and decoded text."""
    tokenizer = ByteBpe.load(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    return tokenizer.round_trip(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        token_count("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates an earlier one, and a digest of the remainder."""
    removed_bytes = expr(
        "aggregate(spans.length, 0L, (total, length) -> total + length)"
    )
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_repeated_passages(documents).select(
        "doc_id",
        (octet_length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
