import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rowfence.llm.queries import read_table
from rowfence.operators.materialize import written
from tests.compare import assert_rows_equal
from tests.llm.corpora import make_edge_case_rows, generate_text, with_internal_columns
from tests.llm.plain import ids_to_bytes, encode_with_library

PASSAGE = generate_text(0, 60)
CLEAN_DOCS = {
    doc_id: f"{doc_id} {generate_text(doc_id, 900)}" for doc_id in range(1, 41)
}
# Synthetic low-quality documents, exact duplicates, near duplicates and shared passages.
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 200).replace(" ", "### ") for doc_id in range(41, 49)
}
DUPLICATE_DOCS = {
    50: CLEAN_DOCS[1].replace(" ", "", 1),
    51: f"{CLEAN_DOCS[2]} ka",
    52: None,
    53: "",
}
SHARED_PASSAGE_DOCS = {
    60: f"{generate_text(60, 80)} 6{PASSAGE}",
    61: f"{generate_text(61, 80)} 7{PASSAGE}",
}


def write_tables(data_dir, rows, labels):
    texts = pa.array([text for _, text in rows], pa.string())
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": texts,
        "lang": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.array(
            [text and len(text) or None for _, text in rows], pa.int64()
        ),
    }
    pq.write_table(pa.table(columns), data_dir / "documents.parquet")
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    labels_table = pa.table([list(labels), list(labels.values())], schema)
    pq.write_table(labels_table, data_dir / "labels.parquet")
    return str(data_dir)


def test_each_stage_removes_expected_content_and_preserves_clean_documents(
    spark, tmp_path
):
    texts = CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS | SHARED_PASSAGE_DOCS
    labels = {doc_id: int(doc_id in CLEAN_DOCS) for doc_id in range(1, 49, 2)}
    data_dir = write_tables(tmp_path, list(texts.items()), labels)
    docs_df = with_internal_columns(read_table(spark, data_dir, "documents"))
    input_dtypes = docs_df.dtypes
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{*LOW_QUALITY_DOCS, 52, 53}, {50}, {51}, set()]
    ):
        docs_df, _ = written(stage(spark, docs_df, data_dir))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        }
        if name == "suffix_array_dedup":
            texts[61] = texts[61].removesuffix(PASSAGE)
        assert docs_df.dtypes == input_dtypes
        expected = [(doc_id, text, len(text)) for doc_id, text in texts.items()]
        assert_rows_equal(docs_df.select("doc_id", "text", "n_chars"), expected)

    pieces = corpus_pipeline.pack(spark, docs_df, data_dir).orderBy("piece").collect()
    for doc_id, text in texts.items():
        token_ids = b"".join(piece.ids for piece in pieces if piece.doc_id == doc_id)
        assert token_ids == ids_to_bytes(
            [*encode_with_library("word_bpe_49k.json", text), 0]
        )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_runs_end_to_end_without_labels(spark, tmp_path, rows):
    pieces_df = corpus_pipeline.run(spark, write_tables(tmp_path, rows, {}))
    distinct_texts = {text for _, text in rows if text and text.strip()}
    assert pieces_df.filter("piece = 0").count() == len(distinct_texts)
