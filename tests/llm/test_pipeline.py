"""End-to-end tests for the corpus pipeline. The credential in the test data is fake."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from rollbook.llm import byte_bpe
from rollbook.llm.corpus import BPE_RANKS, get_tokenizer_path
from rollbook.operators.columns import create_literal_df
from rollbook.sources.scratch import materialize
from tests.comparing import collect_sorted_rows
from tests.llm.odd_rows import EDGE_CASE_ROWS, PLAIN_TEXT, create_text_df

QUESTION = "which of these five rivers is the longest one in the world"
ESSAY = " ".join(f"the answer number {i} is fine" for i in range(400))
TEXTS = [
    ESSAY,
    f"{ESSAY.upper()} indeed",
    "1234 5678",
    f"Homework: {QUESTION.replace('five', 'six')}?",
    "log in with password=madeUpForTheTest and look around",
    "a short and harmless note",
]


def write_pipeline_inputs(spark, path, docs_df, benchmark_text: str) -> str:
    docs_df.write.parquet(f"{path}/documents.parquet")
    create_text_df(spark, [benchmark_text], "item_id").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_each_stage_produces_expected_rows(spark, tmp_path):
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(TEXTS)]
    docs_df = create_literal_df(
        spark,
        rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    data_dir = write_pipeline_inputs(spark, tmp_path, docs_df, QUESTION)
    input_dtypes = docs_df.dtypes
    ids_per_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        ids_per_stage.append(
            [doc_id for doc_id, in collect_sorted_rows(docs_df, "doc_id")]
        )
    assert ids_per_stage == [
        [0, 1, 3, 4, 5],
        [0, 3, 4, 5],
        [0, 4, 5],
        [0, 4, 5],
        [0, 4, 5],
    ]

    redacted_text = "log in with password=[SECRET] and look around"
    decoded_df = byte_bpe.decode(docs_df, get_tokenizer_path(BPE_RANKS)).where(
        F.size("token_ids") == F.col("n_tokens")
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(decoded_df, "doc_id", "decoded", "n_chars")
    ] == [(text.encode(), len(text)) for text in (ESSAY, redacted_text, TEXTS[5])]


def test_pipeline_handles_edge_case_rows(spark, odd, tmp_path):
    result_df = corpus_pipeline.run(
        spark, write_pipeline_inputs(spark, tmp_path, odd, PLAIN_TEXT)
    )
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        EDGE_CASE_ROWS[i][:2] for i in (4, 2, 10, 11, 12)
    ]
    assert set(odd.columns) <= set(result_df.columns)


def test_each_stage_handles_edge_case_rows_in_isolation(spark, odd, tmp_path):
    data_dir = write_pipeline_inputs(spark, tmp_path, odd, PLAIN_TEXT)
    row_counts = [
        materialize(stage(spark, odd, data_dir)).count()
        for _, stage in corpus_pipeline.STAGES
    ]
    assert row_counts == [
        8,
        8,
        len(EDGE_CASE_ROWS) - 3,
        len(EDGE_CASE_ROWS),
        len(EDGE_CASE_ROWS),
    ]


def test_pipeline_handles_empty_input(spark, odd, tmp_path):
    result_df = corpus_pipeline.run(
        spark, write_pipeline_inputs(spark, tmp_path, odd.limit(0), PLAIN_TEXT)
    )
    assert result_df.select("token_ids").collect() == []
