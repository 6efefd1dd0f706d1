"""Tests for the pipeline stages, using a synthetic corpus with one case per stage and edge-case rows."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from ledgerloom.llm.queries import PIECE_MODEL, tokenizer_file
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    edge_case_rows,
    generate_text,
)

LEAK = generate_text(900, 30)
LONG = generate_text(901, 3000)
CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 60, ("south", "north")[doc_id % 2]))
    for doc_id in range(40)
]

# The email address below is fake.
DIRTY_DOCS = [
    (50, "1234 5678"),
    (51, LONG),
    (52, LONG),
    (53, f"{LONG} ma"),
    (54, f"{generate_text(54)} {LEAK}"),
    (56, f"{generate_text(56)} ann@example.org"),
    (58, None),
]


def write_corpus(output_dir, rows: list[tuple]) -> str:
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    )
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "sn"[doc_id % 2] if doc_id < 40 else None,
        }
        for doc_id, text in rows
    ]
    table = pa.Table.from_pylist(
        records, schema.append(pa.field("n_chars", pa.int64()))
    )
    pq.write_table(table, output_dir / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [LEAK]}), output_dir / "benchmark.parquet"
    )
    return str(output_dir)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    result_rows = corpus_pipeline.run(
        spark, write_corpus(tmp_path, CLEAN_DOCS + DIRTY_DOCS + CLEAN_DOCS[:1])
    ).collect()
    decode = SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL)).decode
    expected = [*CLEAN_DOCS, (51, LONG), (56, f"{generate_text(56)} <EMAIL>")]
    assert sorted((row.doc_id, decode(row.ids)) for row in result_rows) == expected
    assert all(row.n_chars == len(decode(row.ids)) for row in result_rows)


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []


@pytest.mark.parametrize(
    "stage, kept", list(zip(dict(corpus_pipeline.STAGES).values(), [8, 9, 13, 13, 13]))
)
def test_each_stage_handles_edge_cases_and_preserves_extra_columns(
    spark, tmp_path, stage, kept
):
    docs_df = documents(spark, edge_case_rows()).withColumns(
        {"lang": lit("s"), "n_chars": lit(None).cast("bigint")}
    )
    result_df = stage(spark, docs_df, write_corpus(tmp_path, []))
    assert result_df.dtypes == docs_df.dtypes or stage is corpus_pipeline.encode_pieces
    assert [
        {row[name] for name in CONFLICTING_COLUMNS} for row in result_df.collect()
    ] == [{"mine"}] * kept
