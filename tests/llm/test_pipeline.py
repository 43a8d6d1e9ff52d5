"""Tests for the corpus pipeline. All texts, including toxic ones and credentials, are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cartcast.llm.corpus import PIECE_MODEL_FILE
from cartcast.llm.piece_model import load_piece_model
from cartcast.llm.tokenization import decode_ids
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

QUESTION = generate_text(20, seed=1)
TEXTS = [
    generate_text(100, seed=2),
    generate_text(100, seed=2),
    generate_text(100, seed=2) + " and more",
    generate_text(100, seed=3) + ". You idiot, you worthless loser!",
    generate_text(100, seed=3),
    f"{generate_text(50, seed=4)} {QUESTION.upper()}",
    "the password = madeup123 is new",
    None,
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, tokenizer_folder):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": make_documents(spark, TEXTS).withColumn(
            "n_chars", F.length("text").cast("long")
        ),
        "labels": table(spark, [], "doc_id long, toxic int"),
        "benchmark": table(spark, [(1, QUESTION)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_consumes_previous_stage_output(spark, folder, output):
    corpus_pipeline.main(["--tables", folder, "--output", output])
    tokens_df = spark.read.parquet(output)
    assert collect_sorted_rows(
        decode_ids(tokens_df, load_piece_model(PIECE_MODEL_FILE)), "doc_id", "decoded"
    ) == [
        (0, TEXTS[0]),
        (4, TEXTS[4]),
        (6, "the password = [REDACTED] is new"),
        (7, ""),
    ]


def test_redaction_updates_character_count(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    redacted_df = corpus_pipeline.redact(spark, docs_df, folder)
    assert redacted_df.dtypes == docs_df.dtypes
    assert all(
        n == (text and len(text))
        for text, n in collect_by_doc_id(redacted_df, "text", "n_chars")
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, folder, name, stage):
    docs_df = with_conflicting_columns(table(spark, EDGE_CASE_ROWS))
    result_df = stage(spark, docs_df, folder)
    assert result_df.count() == (
        11 if name == "near_duplicates" else len(EDGE_CASE_ROWS)
    )
    if name != "tokenization":
        assert result_df.dtypes == docs_df.dtypes
        assert set(collect_sorted_rows(result_df)) <= set(collect_sorted_rows(docs_df))
    assert stage(spark, docs_df.limit(0), folder).isEmpty()
