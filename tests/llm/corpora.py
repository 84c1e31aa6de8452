"""Small test corpora. All text is synthetic and includes deliberate edge cases."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Rows = list[tuple[int | None, str | None]]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "  Two   WORDS \n",
    "it's  they'LL  we've\n\n 12345 67 !!?  ",
    "no\u00a0break \u00a0 wide\u3000 \u2003 next\u0085 line\x1c \x1f sep",
    "e\u0301 \u0301 ÉCOLE İstanbul ΟΔΟΣ straße 日本語 のテキスト 🙂 🙂🙂",
    "nul\x00 byte <|endoftext|> <|startoftext|> marker",
    "a" * 3000,
    "ab " * 1500,
    " " * 700 + "x",
]

# Column names that the operators use for intermediate and output columns.
INTERNAL_COLUMN_NAMES = (
    "row row_key draw rank slice stratum place count digest precedence fingerprint chunk bucket"
    " ids length start kept spans host shard n stay is_good a.b"
).split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sta ven tor pli é ßa".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_edge_case_rows() -> Rows:
    """Return rows with edge-case and very long texts, a null id, and duplicate texts, rows and ids."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 20_000),
        generate_text(2, 40),
        generate_text(2, 40),
        generate_text(3, 300),
    ]
    rows = list(enumerate(texts, start=-3))
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generate_text(4, 30)),
        (None, generate_text(5, 30)),
    ]


def documents(spark: SparkSession, rows: Rows, clashing: bool = True) -> DataFrame:
    """Create a (doc_id, text) DataFrame; `clashing` adds INTERNAL_COLUMN_NAMES to test collisions."""
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([text for _, text in rows], pa.string()),
        }
    )
    df = spark.createDataFrame(table).coalesce(3)
    return with_internal_columns(df) if clashing else df


def with_internal_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in INTERNAL_COLUMN_NAMES})


def read_sample_rows(data_dir: str) -> Rows:
    table = pq.read_table(Path(data_dir, "documents.parquet"))
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def run_sql(sql: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings", "pages"):
            conn.execute(
                f"CREATE VIEW {table} AS FROM '{Path(data_dir, table)}.parquet'"
            )
        return conn.sql(sql).fetchall()
